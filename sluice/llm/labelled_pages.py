"""Web pages, made up, that the extraction model is trained on.

An attribute ``main`` marks what belongs to the main text: ``main=1`` from an element
inwards, ``main=0`` for what is not part of it after all.
"""

PROSE = ("The committee met on Tuesday to discuss the plans for the new bridge, which had been delayed for "
         "several years because of rising costs and a lack of skilled workers in the region.")
SHORT = "It rained."
LINKS = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "News", "Sport", "About us", "Contact"))

NOISE = ("ad ads advert advertisement banner breadcrumb comment comments cookie cookies disqus footer header login menu "
         "modal nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar "
         "signup social sponsored subscribe tags toolbar widget").split()
TEXT = "article body content entry main post story text".split()
"""Words in classes and ids that tell what is in a box."""

PAGES = [
    # A news page that uses sectioning elements throughout.
    f"""<html><head><title>T</title></head><body><header class="site-header"><a href="/">Daily</a></header>
    <nav><ul>{LINKS}</ul></nav><div class="ad">{PROSE}</div><article main=1><h1>New bridge</h1><p>{PROSE}</p><p>{SHORT}</p>
    <ul><li>{SHORT}</li><li>{PROSE}</li></ul><figure><figcaption>The old bridge</figcaption></figure>
    <div class="advert" main=0>{PROSE}</div><blockquote>{PROSE}</blockquote></article>
    <aside class="sidebar"><h2>Most read</h2><ul>{LINKS}</ul><p>{PROSE}</p></aside>
    <section id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>{PROSE}</p></div></section>
    <footer>&copy; Daily. {PROSE}</footer></body></html>""",
    # A blog made of plain boxes, with forms and notices.
    f"""<body><div id="cookie-notice" class="cookie banner notice">{PROSE}<button>Accept</button></div>
    <div id="header"><div class="menu">{LINKS}</div></div><div id="wrapper"><div id="content" class="post-content entry" main=1>
    <h2>A trip</h2><p>{PROSE}</p><table><tr><td>{SHORT}</td><td>42</td></tr></table><p>{SHORT}</p><h3>Day two</h3><div>{PROSE}</div>
    <div class="share social" main=0><a href="#">Share</a></div><pre>x = 1</pre></div>
    <div id="sidebar" class="widget"><form><label>Search</label><input></form><p>{PROSE}</p></div>
    <div class="related"><h4>Related posts</h4><ul>{LINKS}</ul></div></div>
    <form class="newsletter subscribe"><p>{PROSE}</p><label>Mail</label></form><div id="footer">{PROSE}</div></body>""",
    # A page with its text in a main element, and reader comments within the article.
    f"""<body><div class="promo sponsored banner">{PROSE}</div><div class="breadcrumb breadcrumbs"><a href="/">Home</a></div>
    <main main=1><section><h1>Report</h1><p>{PROSE}</p><p>{PROSE}</p><ol><li>{SHORT}</li></ol><dl><dt>Term</dt><dd>{PROSE}</dd></dl>
    </section><section class="comments reply" main=0><article class="comment"><p>{PROSE}</p></article><form><p>{SHORT}</p></form>
    </section></main><aside><p>{PROSE}</p></aside><div class="popup modal login"><p>{PROSE}</p></div>
    <div class="copyright legal"><p>{SHORT}</p></div></body>""",
    # An article in a box named for it, next to navigation without a list.
    f"""<body><div class="nav navigation navbar"><a href="a">One</a> <a href="b">Two</a></div><div class="article body story text" main=1>
    <h1>Story</h1><p>{PROSE}</p><p>{SHORT}</p><p><b>{PROSE}</b></p><h2>More</h2><p>{PROSE}</p></div>
    <div class="ads advertisement"><p>{PROSE}</p></div><div class="disqus discussion"><p>{PROSE}</p></div>
    <div class="pager pagination"><a href="2">Next</a></div><div class="footer bottom"><p>{PROSE}</p><ul>{LINKS}</ul></div></body>""",
    # A forum-like page: a post in boxes, replies below it.
    f"""<body><div class="top header banner"><ul class="menu">{LINKS}</ul></div><div class="notice alert"><p>{PROSE}</p></div>
    <div class="post entry content" main=1><h2>Question</h2><div>{PROSE}</div><ul><li>{SHORT}</li><li>{PROSE}</li></ul>
    <blockquote><p>{PROSE}</p></blockquote><table><tr><th>Year</th><td>{SHORT}</td></tr></table><pre>a b</pre></div>
    <div class="comments replies"><h3>Comments</h3><div class="comment reply"><p>{PROSE}</p></div><div class="comment reply">{PROSE}</div></div>
    <div class="sidebar widget"><h3>Tags</h3><p>{PROSE}</p><ul>{LINKS}</ul></div><div class="footer"><p>{PROSE}</p></div></body>""",
    # A shop's magazine, with offers between and around the text.
    f"""<body><header><a href="/">Shop</a><p>{SHORT}</p></header><div class="banner promo advert"><p>{PROSE}</p></div>
    <div class="sponsored advert"><h2>Offer</h2><p>{PROSE}</p></div><article class="post story" main=1><h1>How to mend a chair</h1>
    <p>{PROSE}</p><h2>Tools</h2><ul><li>{SHORT}</li><li>{PROSE}</li></ul><div class="ad advert" main=0><p>{PROSE}</p></div><p>{SHORT}</p>
    <div><p>{PROSE}</p></div></article><aside class="sidebar related"><h2>Most read</h2><ul>{LINKS}</ul></aside>
    <section class="comments"><h3>Comments</h3><form><p>{SHORT}</p></form><article class="comment"><p>{PROSE}</p></article></section>
    <form class="search login"><label>Name</label><p>{SHORT}</p></form><footer><p>{PROSE}</p></footer></body>""",
    # Every kind of box, within the text and outside of it.
    "<body>" + "".join(f"""<div class="{word}">{PROSE}</div><div id="{word}"><p>{PROSE}</p></div>""" for word in NOISE) + "</body>",
    "<body>" + "".join(f"""<div class="{TEXT[i % len(TEXT)]}" main=1><h2>Title</h2><p>{PROSE}</p><div class="{word}" main=0>{PROSE}</div>
    <p>{SHORT}</p><div class="{word}" main=0><h3>Title</h3><p>{PROSE}</p></div><p>{PROSE}</p><ul><li>{SHORT}</li></ul><p>{PROSE}</p></div>"""
                       for i, word in enumerate(NOISE)) + "</body>",
    # Plain boxes, whose classes say nothing.
    f"""<body><div><a href="/">Home</a> <a href="/n">News</a></div><div><ul>{LINKS}</ul></div><div main=1><h1>Title</h1><p>{PROSE}</p>
    <p>{PROSE}</p><p>{SHORT}</p><p>{PROSE}</p><h2>More</h2><p>{PROSE}</p></div><div><h3>Title</h3><ul>{LINKS}</ul></div>
    <div><p>{PROSE}</p></div><div>{SHORT}</div></body>""",
    f"""<body><div><div><div>{SHORT}</div><div>{LINKS}</div></div><div><div main=1><h2>Title</h2><p>{PROSE}</p><p>{PROSE}</p>
    <ul><li>{SHORT}</li><li>{PROSE}</li></ul><p>{PROSE}</p></div><div><h3>Title</h3><p>{SHORT}</p><a href="/">Next</a></div></div>
    <div><p>{SHORT}</p><p><a href="/a">About us</a></p></div></div></body>""",
    f"""<body><table><tr><td><a href="/">Home</a><a href="/n">News</a></td><td main=1><h1>Title</h1>{PROSE}<p>{PROSE}</p><p>{PROSE}</p>
    <p>{SHORT}</p></td><td>{SHORT}</td></tr></table><div><p>{SHORT}</p></div></body>""",
]
