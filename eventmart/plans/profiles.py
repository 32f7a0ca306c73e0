"""Load profiles: each game property is loaded by one of these declarative recipes.

A profile says which flatten columns to derive and how, how an event is
identified, which shards a run reads, how new rows meet stored ones and how the
tables are laid out. Adding a game means choosing (or writing) a profile; the
operators stay shared. The two profiles below look alike but deliberately give
different answers on the same rows (event day, level slot, repeated keys,
action sequence, experiment arms); tests pin every difference.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from eventmart.functions import (
    bag_max_like_sql,
    bag_max_sql,
    concat_keys_sql,
    concat_like_sql,
    flatten_entries_sql,
    local_date_sql,
    parse_day_sql,
    recode_arm_sql,
    round_int_sql,
    safe_int_sql,
    surrogate_key_sql,
)
from eventmart.functions.arms import FOUR_WAY_ARMS, TWO_WAY_ARMS
from eventmart.functions.sql import ident

# A field rule is Spark SQL expression text over the raw event columns.
Builder = Callable[[], str]

EP, UP = "event_params", "user_properties"
# Reporting offset of both profiles' event days (UTC+7).
LOCAL_ZONE = "+07:00"
# Key pattern of experiment assignments in user properties; '_' is a LIKE wildcard.
EXPERIMENT_PATTERN = "firebase_exp_%"
# Keys of the in-level action sequence: five fixed keys (keyed) or a LIKE pattern (daily).
ACTION_KEYS = ("action_seq_1", "action_seq_2", "action_seq_3", "action_seq_4", "action_seq_5")
ACTION_PATTERN = "action_seq_%"


def ep(key: str, slot: str, **kw) -> Builder:
    return lambda: bag_max_sql(EP, key, slot, **kw)


def up(key: str, slot: str, **kw) -> Builder:
    return lambda: bag_max_sql(UP, key, slot, **kw)


def copy(path: str) -> Builder:
    return lambda: ident(path)


def _ms_date(x: str) -> str:
    return local_date_sql(x, LOCAL_ZONE, unit="ms")


@dataclass(frozen=True)
class ShardWindow:
    """Shards ``as_of - oldest`` through ``as_of - newest``; ``newest=None`` means no upper bound."""

    oldest: int
    newest: int | None


@dataclass(frozen=True)
class Profile:
    name: str
    flatten: Sequence[tuple[str, Builder]]
    base: Sequence[tuple[str, str]]
    identity: Sequence[str]
    first_window: ShardWindow
    incremental_window: ShardWindow
    flatten_cluster: Sequence[str]
    base_cluster: Sequence[str]
    arms: Mapping[str, Sequence[str]]
    key: str | None = None
    base_lookback_days: int | None = None
    checks: Sequence[tuple[str, str]] = field(default_factory=tuple)

    @property
    def flatten_names(self) -> list[str]:
        return [n for n, _ in self.flatten]

    @property
    def base_names(self) -> list[str]:
        return [n for n, _ in self.base]

    def builder(self, name: str) -> Builder:
        return dict(self.flatten)[name]

    def field_sql(self, name: str) -> str:
        return dict(self.flatten)[name]()


_SHARED_PARAMS: list[tuple[str, Builder]] = [
    ("ga_session_id", ep("ga_session_id", "int_value")),
    ("ga_session_number", ep("ga_session_number", "int_value")),
]

_AD_AND_FEATURE_TAIL: list[tuple[str, Builder]] = [
    ("feature_placement", ep("feature_placement", "string_value")),
    ("feature_name", ep("feature_name", "string_value")),
    ("feature_duration", ep("feature_duration", "int_value")),
    ("button_name", ep("button_name", "string_value")),
    ("button_placement", ep("button_placement", "string_value")),
    ("ad_type", ep("ad_type", "string_value")),
    ("ad_unit_name", ep("ad_unit_name", "string_value")),
    ("reason", ep("reason", "string_value")),
    ("resource_type", ep("resource_type", "string_value")),
    ("engagement_time_msec", ep("engagement_time_msec", "int_value")),
    ("resource_amount", ep("resource_amount", "int_value")),
    ("event_params_json", lambda: flatten_entries_sql(EP)),
]

_CONTEXT = [
    ("mobile_marketing_name", copy("device.mobile_marketing_name")),
    ("mobile_model_name", copy("device.mobile_model_name")),
    ("operating_system_version", copy("device.operating_system_version")),
]
_PLACE = [
    ("language", copy("device.language")),
    ("country", copy("geo.country")),
    ("city", copy("geo.city")),
    ("continent", copy("geo.continent")),
]
_HEAD = [
    ("event_timestamp", copy("event_timestamp")),
    ("event_name", copy("event_name")),
    ("user_pseudo_id", copy("user_pseudo_id")),
    ("platform", copy("platform")),
    ("app_version", copy("app_info.version")),
]

KEYED = Profile(
    name="keyed",
    flatten=[
        ("surrogate_key", lambda: surrogate_key_sql()),
        ("event_date", lambda: local_date_sql("event_timestamp", LOCAL_ZONE)),
        *_HEAD,
        *_CONTEXT,
        *_PLACE,
        ("current_level", up("current_level", "string_value", after=safe_int_sql)),
        ("first_open_date", up("first_open_time", "int_value", after=_ms_date)),
        ("campaign", up("campaign", "string_value")),
        ("adset", up("adset", "string_value")),
        ("firebase_exp", lambda: recode_arm_sql(bag_max_like_sql(UP, EXPERIMENT_PATTERN, "string_value"), FOUR_WAY_ARMS)),
        *_SHARED_PARAMS,
        ("level", ep("level", "string_value", after=safe_int_sql)),
        ("start_type", ep("play_type", "string_value")),
        ("play_index", ep("play_index", "int_value")),
        ("play_duration", ep("play_duration", "int_value")),
        ("lose_by", ep("lose_by", "string_value")),
        ("action_sequence", lambda: concat_keys_sql(EP, ACTION_KEYS)),
        ("result_by", ep("result", "string_value")),
        ("ad_format", ep("ad_format", "string_value")),
        ("ad_network", ep("ad_network", "string_value")),
        ("ad_platform", ep("ad_platform", "string_value")),
        ("ad_source", ep("ad_source", "string_value")),
        ("ad_duration", ep("ad_duration", "int_value")),
        ("value", ep("value", "double_value")),
        ("currency", ep("currency", "string_value")),
        ("event_value_in_usd", copy("event_value_in_usd")),
        ("placement", ep("placement", "string_value")),
        ("current_screen", up("current_screen", "string_value")),
        *_AD_AND_FEATURE_TAIL,
    ],
    base=[
        ("surrogate_key", "surrogate_key"),
        ("event_name", "event_name"),
        ("event_timestamp", "event_timestamp"),
        ("event_date", "event_date"),
        ("user_pseudo_id", "user_pseudo_id"),
        ("ga_session_number", "ga_session_number"),
        ("ga_session_id", "ga_session_id"),
        ("app_version", "app_version"),
        ("device_mobile_marketing_name", "mobile_marketing_name"),
        ("device_mobile_model_name", "mobile_model_name"),
        ("device_operating_system_version", "operating_system_version"),
        ("language", "language"),
        ("country", "country"),
        ("city", "city"),
        ("continent", "continent"),
        ("first_open_date", "first_open_date"),
        ("current_level", "current_level"),
        ("campaign", "campaign"),
        ("adset", "adset"),
        ("current_screen", "current_screen"),
        ("firebase_exp", "firebase_exp"),
    ],
    identity=("surrogate_key",),
    key="surrogate_key",
    first_window=ShardWindow(oldest=2, newest=1),
    incremental_window=ShardWindow(oldest=2, newest=None),
    base_lookback_days=2,
    flatten_cluster=("event_name", "user_pseudo_id"),
    base_cluster=("event_name", "user_pseudo_id"),
    arms=FOUR_WAY_ARMS,
    checks=(("surrogate_key", "unique"), ("surrogate_key", "not_null"), ("event_date", "not_null")),
)

DAILY = Profile(
    name="daily",
    flatten=[
        ("event_date", lambda: parse_day_sql("event_date")),
        *_HEAD,
        *_CONTEXT,
        ("advertising_id", copy("device.advertising_id")),
        *_PLACE,
        ("current_level", up("current_level", "string_value", before=safe_int_sql)),
        ("first_open_date", up("first_open_time", "int_value", before=_ms_date)),
        ("campaign", up("campaign", "string_value")),
        ("adset", up("adset", "string_value")),
        ("firebase_exp", lambda: recode_arm_sql(bag_max_like_sql(UP, EXPERIMENT_PATTERN, "string_value"), TWO_WAY_ARMS)),
        *_SHARED_PARAMS,
        ("level", ep("level", "int_value")),
        ("start_type", ep("play_type", "string_value")),
        ("play_index", ep("play_index", "int_value")),
        ("play_duration", ep("play_time", "double_value", after=round_int_sql)),
        ("lose_by", ep("lose_by", "string_value")),
        ("action_sequence", lambda: concat_like_sql(EP, ACTION_PATTERN)),
        ("result_by", ep("result", "string_value")),
        ("ad_format", ep("ad_format", "string_value")),
        ("ad_network", ep("ad_network", "string_value")),
        ("ad_platform", ep("network_name", "string_value")),
        ("ad_duration", ep("ad_duration", "int_value")),
        ("value", ep("value", "double_value")),
        ("currency", ep("currency", "string_value")),
        ("event_value_in_usd", copy("event_value_in_usd")),
        ("placement", ep("placement", "string_value")),
        ("current_screen", ep("current_screen", "string_value")),
        *_AD_AND_FEATURE_TAIL,
    ],
    base=[
        (n, n)
        for n in (
            "event_name",
            "event_timestamp",
            "event_date",
            "user_pseudo_id",
            "ga_session_number",
            "ga_session_id",
            "app_version",
            "mobile_marketing_name",
            "mobile_model_name",
            "operating_system_version",
            "advertising_id",
            "language",
            "country",
            "city",
            "continent",
            "first_open_date",
            "current_level",
            "campaign",
            "adset",
            "current_screen",
            "firebase_exp",
        )
    ],
    identity=("user_pseudo_id", "event_name", "event_timestamp"),
    first_window=ShardWindow(oldest=1, newest=1),
    incremental_window=ShardWindow(oldest=1, newest=1),
    flatten_cluster=("event_name", "platform"),
    base_cluster=(),
    arms=TWO_WAY_ARMS,
    checks=(("event_date", "not_null"),),
)

PROFILES = {p.name: p for p in (KEYED, DAILY)}


def with_params(profile: Profile, slots: Mapping[str, str]) -> Profile:
    """``profile`` with a further flatten column for each event parameter in ``slots``, read from that value slot."""
    more = [(key, ep(key, slot)) for key, slot in slots.items()]
    return replace(profile, name="+".join([profile.name, *slots]), flatten=[*profile.flatten, *more])
