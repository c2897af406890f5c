"""A small labelled table for telling an article from the rest of a page.

Invented pages in layouts that are common on the web. A block whose text starts with ``+``
belongs to the article; every other block does not.
"""

LABELLED_PAGES = [
    # Semantic tags, with short and linked blocks inside the article.
    """<header><a href=/>The Harbour Post</a></header><nav><ul><li><a href=/n>News</a><li><a href=/s>Sport</a></ul></nav>
    <article><h1>+Ferry line reopens</h1><p>+The ferry between the two banks of the river runs again after three weeks of repairs to its landing stage.
    <p>+At last.<p>+<a href=/map>The full timetable</a><p>+Tickets cost the same as before, and bicycles travel free of charge on every crossing until the end of May.</article>
    <aside><h3>Most read</h3><a href=/1>Storm closes the pier for a second night in a row</a></aside>
    <footer>All rights reserved by the publishers of this newspaper and by the authors of each of its articles.</footer>""",
    # Named containers; an advert and reader comments as long as paragraphs.
    """<div class=menu><a href=/>Home</a> <a href=/r>Recipes</a></div><div class="ad">Save a third on every pan in our spring sale, delivered to your door within two working days.</div>
    <article><h1>+Bread without kneading</h1><p>+Stir flour, water, salt and a pinch of yeast, then leave the dough alone in a cool place overnight.</p><p>+Wait.</p><p>+Bake it in a hot pot with the lid on for half an hour and without it until the crust is brown.</p></article>
    <div id=comments><p>I tried this on Sunday with rye flour, and it came out flat but tasted better than anything from the shop.</p><p>Thanks!</p></div>
    <form>Write to us <p>Your address is never passed on to anyone and is deleted when you leave the list.</p></form>""",
    # Long furniture next to long furniture and to the article.
    """<div class=banner>Members read every story of the last twenty years without adverts, on all their devices and for less than a coffee.</div>
    <div class=notice>This site stores small files on your computer to remember your choices, to count its visits and to show maps.</div>
    <article><p>+Bees find their way by the sun, and on cloudy days by the pattern of light that they see in any patch of blue sky.</p>
    <div class=promo>Our garden calendar tells you month by month what to sow, what to cut back and what to leave to the insects.</div>
    <p>+Back in the hive they dance.</p><p>+Direction and length of the dance tell the others where to fly and how far away the flowers are.</p></article>
    <section class=comments><p>My grandfather kept bees behind his house, and as children we were allowed to watch them from a bench by the wall.</p>
    <p>Is it true that they sleep at night, and if so, do they all sleep at the same time or do they take turns guarding?</p>
    <p>They do take turns, as far as I know, but I have only read about it and never stayed up long enough to see it.</p></section>
    <aside><p>The author has written about animals for thirty years and lives with two dogs in a small village near the coast.</p>
    <p>More of these columns can be found in the weekend edition, which is sold in kiosks and railway stations everywhere.</p></aside>
    <form><p>Tell us what you think about this page, and we will answer as soon as one of our editors has read your letter.</p></form>
    <footer><p>This newspaper is printed on recycled paper by a company that is owned by its readers, its writers and its printers.</p>
    <p>Nothing on these pages may be copied without the written consent of those who wrote it or took the pictures shown.</p></footer>""",
    # No useful names: word counts and links of a block and its neighbours decide.
    """<div><a href=/>Start</a></div><div><a href=/a>About</a></div><div><a href=/c>Contact</a></div>
    <div><h2>+A walk around the lake</h2></div><div>+The path starts behind the mill and follows the shore for about seven kilometres, most of it in the shade of old beeches.</div>
    <div>+Take water with you.</div><div>+Halfway round there is a <a href=/hut>hut</a> whose owner sells soup and cake from April to October, except when it rains all day.</div>
    <div>+From there the way back is short and flat, and children manage it easily even at the end of a long afternoon outside.</div>
    <div><a href=/p>Previous</a></div><div><a href=/n>Next</a></div><div><a href=/t>Terms of use</a></div><div>Copyright by the lake and forest society</div>""",
    """<table><tr><td><a href=/1>Index</a><td><a href=/2>Forum</a><td><a href=/3>Search the archive of all issues since the first year</a></table>
    <div>+Choosing a saw</div><div>+A saw for fresh wood has large teeth with wide gaps, so that wet chips fall out instead of clogging the cut.</div>
    <div>+For dry boards take a finer blade, and hold it at a low angle while you start the cut with a few short strokes.</div>
    <div>+Oil it.</div><div>+Hung on a nail in a dry room, a good saw stays sharp for years and can be filed many times before it is worn out.</div>
    <div><a href=/4>More about tools and how to look after them in the winter months</a></div><div><a href=/5>Top</a></div><div>Page 4 of 12 in this section</div>""",
    """<div><a href=/>News</a> <a href=/w>Weather</a> <a href=/l>Local</a></div><div>Tuesday, light rain, nine degrees</div><div><a href=/x>Subscribe</a></div>
    <h1>+Library extends its hours</h1><div>+From next month the town library stays open until ten in the evening on weekdays, as readers had asked for in a survey.</div>
    <div>+Why now?</div><div>+The reading room on the first floor will be staffed by volunteers, who receive a short training before they begin.</div>
    <div><a href=/y>School roof repaired ahead of time</a></div><div><a href=/z>New buses for the eastern suburbs</a></div><div>Imprint</div>""",
    # The whole page in one form.
    """<form method=post action=page.aspx id=aspnetForm><div class=menu><a href=/>Start</a> <a href=/t>Trails</a></div>
    <main><h1>+Bridge on the north trail open again</h1><p>+Walkers can cross the gorge once more, since the new planks were laid and tested last week.</p><p>+Mind the ice.</p></main>
    <div class=footer>The council looks after all trails in the valley and is glad to hear of fallen trees and missing signs.</div></form>""",
]
