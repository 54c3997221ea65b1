"""Main text of pages: templates that were held out, odd markup and odd rows."""

import re
from time import process_time

from sluice.llm.labelled_pages import PAGES
from sluice.llm.main_text import extract_main_text, main_text, read_page, train

MODEL = train()


def test_template_of_a_kind_seen_in_training():
    page = """<!DOCTYPE html><body><nav><ul><li><a href=/>Home</a></ul></nav><div class="ad">Buy this now, it is very good.</div>
    <article><h1>A &amp; B</h1><p><b>First   text.<br><p>Second&nbsp;one</p><p>Ok.</p><script>var t="</p>";</script></article>
    <section class="comments"><p>I do not agree with any of this at all.</p></section><footer>&copy; us. All of us are here.</footer>"""
    assert main_text(page, MODEL) == "A & B\nFirst text.\nSecond one\nOk."


def test_marginals_match_enumeration():
    from itertools import product
    from math import exp

    nodes = read_page("<div class=ad><p>x y</p><p><a>z</a></p></div><article>Some text of its own</article>")
    weight = [0.0, 0.0]
    inside = [[0.0, 0.0] for _ in nodes]
    for state in product((0, 1), repeat=len(nodes)):
        total = sum(MODEL.looks[x][s] for n, s in zip(nodes, state) for x in MODEL.known(n))
        total += sum(MODEL.passed[state[n.parent]][s] for n, s in list(zip(nodes, state))[1:])
        weight[0] += exp(total)
        for i, s in enumerate(state):
            inside[i][s] += exp(total)
    for chance, (_, yes) in zip(MODEL.chances(nodes), inside):
        assert abs(chance - yes / weight[0]) < 1e-9


def test_most_text_of_held_out_templates_is_right():
    right = total = 0
    for i, page in enumerate(PAGES):
        nodes = read_page(page)
        for node, chance in zip(nodes, train(PAGES[:i] + PAGES[i + 1:]).chances(nodes)):
            if not node.tag:
                right, total = right + ((chance > 0.5) == node.main), total + 1
    assert right / total > 0.8


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "<article><p>a &lt; b &am"), (4, "<article><p>1 < 2 <b"), (5, "<p" * 5000), (6, "<article>" + "<p>x" * 3000)]
    df = spark.createDataFrame([(*r, 5) for r in rows], "page_id long, html string, text int")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(df).collect()}
    assert got[1] == got[2] == got[5] == ("", 0) and got[3] == ("a < b &am", 9) and got[4] == ("1 < 2", 5)
    assert re.fullmatch(r"(x\n){2999}x", got[6][0])
    assert extract_main_text(df.limit(0)).count() == 0


def test_plain_boxes_whose_classes_say_nothing():
    first = "Rivers in the north rose again on Friday after three days of rain, and several roads were closed by noon."
    second = "Officials said that the water should fall by the weekend, although more showers are expected in the hills."
    third = "Farmers moved their animals to higher ground while volunteers filled bags with sand along the lower bank."
    box = """<body><div{0}><div{0}><a href=/>Start</a><a href=/w>Weather</a></div><div{0}><div{0}><h1>Floods</h1><p>{1}</p><p>{2}</p>
    <p>Nobody was hurt.</p><p>{3}</p></div><div{0}><h4>Popular</h4><ul><li><a href=/1>One thing</a></li><li><a href=/2>Two</a></li></ul>
    </div></div><div{0}>Copyright</div></div></body>"""
    for name in ("", ' class="css-1x9f sc"'):
        text = main_text(box.format(name, first, second, third), MODEL)
        assert text == "\n".join(["Floods", first, second, "Nobody was hurt.", third])


def test_closing_tags_take_constant_time():
    start = process_time()
    nodes = read_page("<div>" * 20_000 + "x</p></section></table>" * 20_000)
    assert process_time() - start < 5 and sum(n.tag == "div" for n in nodes) == 20_000
    assert [n.parent for n in read_page("<div><ul><li>a</div>b</ul>c")] == [-1, 0, 1, 2, 3, 0, 0]
