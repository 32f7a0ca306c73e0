-- Daily-profile flatten columns for every raw row of the first daily property (by id), repeats kept.
WITH prop AS (
    SELECT min(property_id) AS property_id FROM app_streams WHERE load_profile = 'daily'
),
ev AS (
    SELECT * FROM app_events
    WHERE stream_id IN (SELECT stream_id FROM app_streams WHERE property_id = (SELECT property_id FROM prop))
),
m AS (
    SELECT
        *,
        list_max([x.value.string_value FOR x IN user_properties IF x.key LIKE 'firebase_exp_%']) AS up_exp,
        list_max([x.value.double_value FOR x IN event_params IF x.key = 'play_time']) AS ep_play_time,
        [y.v FOR y IN list_sort(
            [{'k': x.key, 'v': x.value.string_value} FOR x IN event_params
             IF x.key LIKE 'action_seq_%' AND x.value.string_value IS NOT NULL])] AS actions
    FROM ev
)
SELECT
    CASE WHEN regexp_full_match(event_date, '[0-9]{8}') THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE) END AS event_date,
    event_timestamp,
    event_name,
    user_pseudo_id,
    platform,
    app_info.version AS app_version,
    device.mobile_marketing_name AS mobile_marketing_name,
    device.mobile_model_name AS mobile_model_name,
    device.operating_system_version AS operating_system_version,
    device.advertising_id AS advertising_id,
    device.language AS language,
    geo.country AS country,
    geo.city AS city,
    geo.continent AS continent,
    list_max([
        CASE WHEN regexp_full_match(trim(x.value.string_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(x.value.string_value) AS BIGINT) END
        FOR x IN user_properties IF x.key = 'current_level']) AS current_level,
    list_max([CAST(epoch_ms(x.value.int_value) + INTERVAL 7 HOUR AS DATE) FOR x IN user_properties IF x.key = 'first_open_time']) AS first_open_date,
    list_max([x.value.string_value FOR x IN user_properties IF x.key = 'campaign']) AS campaign,
    list_max([x.value.string_value FOR x IN user_properties IF x.key = 'adset']) AS adset,
    CASE
        WHEN lower(up_exp) IN ('1', 'true', 't') THEN 'B'
        WHEN lower(up_exp) IN ('0', 'false', 'f') THEN 'A'
        ELSE up_exp
    END AS firebase_exp,
    list_max([x.value.int_value FOR x IN event_params IF x.key = 'ga_session_id']) AS ga_session_id,
    list_max([x.value.int_value FOR x IN event_params IF x.key = 'ga_session_number']) AS ga_session_number,
    list_max([x.value.int_value FOR x IN event_params IF x.key = 'level']) AS level,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'play_type']) AS start_type,
    list_max([x.value.int_value FOR x IN event_params IF x.key = 'play_index']) AS play_index,
    CASE
        WHEN isnan(ep_play_time) OR isinf(ep_play_time) THEN NULL
        WHEN round(ep_play_time) >= 9223372036854775808.0 OR round(ep_play_time) < -9223372036854775808.0 THEN NULL
        ELSE CAST(round(ep_play_time) AS BIGINT)
    END AS play_duration,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'lose_by']) AS lose_by,
    CASE WHEN len(actions) > 0 THEN array_to_string(actions, '|') END AS action_sequence,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'result']) AS result_by,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'ad_format']) AS ad_format,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'ad_network']) AS ad_network,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'network_name']) AS ad_platform,
    list_max([x.value.int_value FOR x IN event_params IF x.key = 'ad_duration']) AS ad_duration,
    list_max([x.value.double_value FOR x IN event_params IF x.key = 'value']) AS value,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'currency']) AS currency,
    event_value_in_usd,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'placement']) AS placement,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'current_screen']) AS current_screen,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'feature_placement']) AS feature_placement,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'feature_name']) AS feature_name,
    list_max([x.value.int_value FOR x IN event_params IF x.key = 'feature_duration']) AS feature_duration,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'button_name']) AS button_name,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'button_placement']) AS button_placement,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'ad_type']) AS ad_type,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'ad_unit_name']) AS ad_unit_name,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'reason']) AS reason,
    list_max([x.value.string_value FOR x IN event_params IF x.key = 'resource_type']) AS resource_type,
    list_max([x.value.int_value FOR x IN event_params IF x.key = 'engagement_time_msec']) AS engagement_time_msec,
    list_max([x.value.int_value FOR x IN event_params IF x.key = 'resource_amount']) AS resource_amount,
    coalesce(
        [{'key': x.key, 'string_value': x.value.string_value, 'int_value': x.value.int_value,
          'float_value': x.value.float_value, 'double_value': x.value.double_value} FOR x IN event_params],
        []
    ) AS event_params_json
FROM m
