"""Labelled web pages from which the weights of the text extraction are learned.

The pages are made up for this purpose. Each is a list of consecutive stretches of
markup with True for the article and False for everything around it.
"""

PROSE = "The river rose in the night and by morning the lower fields lay under water as far as <a href='/mill'>the old mill and the road to the station beyond it</a>. "
MORE = "Farmers led their cattle to the hill while neighbours carried grain from the barns before the road closed. "

LABELLED_PAGES = [
    [
        ("<html><head><title>River rises | Valley News</title></head><body><header><div class='logo'>Valley News</div></header>"
         "<nav class='menu'><ul><li><a href='/'>Home</a></li><li><a href='/w'>Weather</a></li><li><a href='/s'>Sport</a></li>"
         "<li><a href='/c'>Contact us</a></li></ul></nav><div class='ad'>Buy two pairs of boots and pay for one this week only.</div>", False),
        ("<article><h1>River rises</h1><p>" + PROSE + "</p><p>" + MORE + "</p><h3>What is closed for now</h3><ul><li>The bridge at the lower mill is closed</li><li>" + MORE + "</li></ul></article>", True),
        ("<footer>Copyright Valley News. All rights reserved. Terms and privacy.</footer></body></html>", False),
    ],
    [
        ("<body><div class='cookie notice banner' role='dialog'>We use cookies to improve your visit. Accept or decline.</div>"
         "<div id='breadcrumbs' class='breadcrumb'><a>Home</a> <a>Garden</a></div><div class='wrap'>", False),
        ("<div class='content post entry'><h2>Pruning apple trees</h2><p>" + MORE + PROSE + "</p><blockquote>" + PROSE + "</blockquote>", True),
        ("<div class='share social buttons'>Share this on your favourite network</div>", False),
        ("<p>" + PROSE + MORE + "</p></div>", True),
        ("<aside class='sidebar widget'><h3>Popular posts</h3><ul><li>Ten roses for shade</li><li>How to dig a pond</li></ul></aside>"
         "<section id='comments' class='comments'><h3>Two comments</h3><div class='comment reply'><p>Great read, thank you so much for writing "
         "this, I tried it at once.</p></div><form class='respond'><label>Leave a reply with your name and mail</label></form></section></div></body>", False),
    ],
    [
        ("<body><header class='header'><p>The daily page for people who mend old clocks</p></header><div role='navigation' class='nav navbar'>"
         "<a>Clocks</a><a>Watches</a><a>Tools</a></div><main><div class='advertisement ads sponsored promo'><p>Sponsored: a better "
         "screwdriver for half the price, order now and save.</p></div>", False),
        ("<section class='article body'><h1>A clock that lost an hour</h1><p>" + PROSE + MORE + "</p><h4>The parts and what they are made of</h4><table><tr><td>Wheel</td>"
         "<td>Brass</td></tr></table><ol><li>" + PROSE + "</li></ol><p>" + MORE + "</p></section>", True),
        ("<div class='related recommended'><h4>Read next</h4><a>Why pendulums swing slower in summer</a></div><div class='newsletter subscribe "
         "popup modal'>Sign up for our weekly letter and never miss a story.</div></main><div class='footer copyright' role='contentinfo'>"
         "Imprint and contact. All rights reserved by the editors.</div></body>", False),
    ],
]
