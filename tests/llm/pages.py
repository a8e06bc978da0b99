"""Hand-written HTML pages that embed the same article in different layouts. All text is synthetic."""

TITLE = "Harbour bridge reopens after two years"
FIRST_PARAGRAPH = "The harbour bridge carried traffic again on Monday, two years after inspectors found cracks in its deck."
SECOND_PARAGRAPH = "Engineers replaced 140 steel plates, and the toll stays as it was. Cyclists get a lane of their own."
THIRD_PARAGRAPH = "Night closures go on until May."
ARTICLE = "\n".join([TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH])

_PARAGRAPHS = (
    f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
)
_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "News", "Sport", "Weather", "Contact")
)
_READER_COMMENTS = [
    "About time. I have driven the long way round every morning, and it has cost me a fortune in fuel and patience.",
    "The old lane was safer, if you ask me, but nobody ever does. Let us see how long the new plates last this time.",
    "Does anyone know whether the ferry keeps running? It was slow, but I had grown rather fond of the crossing.",
]
_AD_TEXT = "Switch your energy supplier today and save up to a third on your winter bills, guaranteed."
_ABOUT = "The Courier has reported on the town and its coast since 1871, and is owned by its readers."
_COOKIE_NOTICE = "We store cookies to remember your settings and to count visitors. By reading on, you agree."


def _render_comments(template: str) -> str:
    return "".join(template.format(comment) for comment in _READER_COMMENTS)


PAGES = {
    "sectioning tags": f"""<!DOCTYPE html><html><head><title>Courier</title><style>p{{color:red}}</style></head><body>
        <header><h1><a href="/">The Courier</a></h1><p>News from the coast, every day.</p><nav><ul>{_LINKS}</ul></nav>
        </header><main><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}</p><aside>{_AD_TEXT}</aside><p>{SECOND_PARAGRAPH}</p>
        <script>document.write("<p>no</p>")</script><p>{THIRD_PARAGRAPH}</p><footer>Filed under transport</footer></article>
        <section id="comments"><h2>Comments</h2>{_render_comments("<article><p>{}</p></article>")}</section></main>
        <aside><h3>About us</h3><p>{_ABOUT}</p></aside><footer><p>&copy; The Courier</p></footer></body></html>""",
    "telling classes": f"""<div id="cookieNotice"><p>{_COOKIE_NOTICE}</p></div><div class="page has-sidebar">
        <div class="topnav"><ul>{_LINKS}</ul></div><div class="post"><h1>{TITLE}</h1><div class="entry-content">
        <p>{FIRST_PARAGRAPH}</p><div class="ad-slot"><p>{_AD_TEXT}</p></div><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></div>
        <div class="comments">{_render_comments('<div class="comment"><p>{}</p></div>')}</div></div>
        <div class="sidebar"><p>{_ABOUT}</p></div><div class="site-footer">All rights reserved.</div></div>""",
    "meaningless classes": f"""<div class="x1"><ul>{_LINKS}</ul></div><div class="k9">{_COOKIE_NOTICE} <button>OK</button>
        </div><div class="q2"><div class="z7"><h1>{TITLE}</h1>{_PARAGRAPHS}</div><div class="m4"><h3>3 answers</h3>
        {_render_comments('<div class="u8"><div class="v1"><a href="/u">reader</a> on Monday</div><p>{}</p></div>')}</div>
        <div class="w5"><h4>More</h4><ul>{_LINKS}</ul><p>{_ABOUT}</p></div></div>
        <div class="f0">&copy; Courier</div>""",
    "table layout": f"""<body><table><tr><td colspan=2><a href="/">Home</a> | <a href="/n">News</a> |
        <a href="/s">Sport</a><tr><td><ul>{_LINKS}</ul><td><h2>{TITLE}</h2>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br><br>{THIRD_PARAGRAPH}
        <tr><td colspan=2><font size=1>Copyright 1999 The Courier</font></table>""",
    "no container": f"""<ul>{_LINKS}</ul><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<p><b>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}
        <form><p>Get our newsletter every Friday.</p><input name=mail><button>Sign up</button></form>
        <div id=footer>The Courier, 1 Quay Street</div>""",
    "inside a form": f"""<form id="page"><div class="menu"><ul>{_LINKS}</ul></div><div id="main"><h1>{TITLE}</h1>
        <div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div><div>{THIRD_PARAGRAPH}</div><p hidden>Draft</p><p style="display: none">Old</p>
        </div><div class="legal">{_ABOUT}</div></form>""",
    "teasers beside it": f"""<nav><ul>{_LINKS}</ul></nav><div><article><h1>{TITLE}</h1><section><p>{FIRST_PARAGRAPH}</p></section>
        <section><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></section><div><a href="/f">Share</a> <a href="/p">Print</a></div>
        </article><div>{_render_comments('<article><h3><a href="/o">Another story</a></h3><p>{}</p></article>')}</div></div>""",
    "linked headline": f"""<header><h1><a href="/">The Courier</a></h1></header><nav><ul>{_LINKS}</ul></nav><article>
        <h1><a href="/bridge">{TITLE}</a></h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p><a href="/closures">{THIRD_PARAGRAPH}</a></p>
        </article><footer>{_ABOUT}</footer>""",
    "names run together": f"""<div id="mainmenu"><ul>{_LINKS}</ul></div><div id="maincontent"><h1>{TITLE}</h1>
        {_PARAGRAPHS}<div class="adcontainer"><p>{_AD_TEXT}</p></div><div id="usercomments">{_render_comments("<p>{}</p>")}</div>
        </div><div id="rightsidebar"><p>{_ABOUT}</p></div><div id="cookiebanner"><p>{_COOKIE_NOTICE}</p></div>""",
    "custom elements": f"""<site-header><ul>{_LINKS}</ul></site-header><article><h1>{TITLE}</h1>
        <p>{FIRST_PARAGRAPH.replace("Monday", "<local-time>Monday</local-time>")}</p><ad-slot>{_AD_TEXT}</ad-slot><p>{SECOND_PARAGRAPH}</p>
        <p>{THIRD_PARAGRAPH}</p><user-comments>{_render_comments("<p>{}</p>")}</user-comments></article><site-footer>{_ABOUT}""",
    "landmark roles": f"""<div role="banner">The Courier</div><div role="navigation"><ul>{_LINKS}</ul></div>
        <div role="main"><h1>{TITLE}</h1>{_PARAGRAPHS}</div><div role="complementary">{_render_comments("<p>{}</p>")}</div>
        <div role="contentinfo"><p>{_ABOUT}</p></div>""",
}
