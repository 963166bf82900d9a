import itertools
import time

import numpy as np

from streamgauge.llm import main_text


def test_blocks_of_untidy_markup():
    # Made-up page: unclosed tags, quotes with ">", raw elements, references with and without ";".
    page = ('<!-- <p>no</p> --><script>var a = "<p>no</p>";</script><title>no</title><p title="a > b">one&nbsp;<b>tw</b>o<br>three'
            '<p>R&ampD &lt;b&gt; &#233;<div><li>x<li><a href=q>link</a></div>3 < 4 <p class=')
    assert [b.text for b in main_text.blocks(page)] == ["one two three", "R&D <b> é", "x", "link", "3 < 4"]
    assert [round(b.link_share) for b in main_text.blocks(page)] == [0, 0, 0, 1, 0]
    assert main_text.blocks("") == [] and main_text.blocks(" \n<p></p>") == []


def test_deep_nesting_takes_linear_time():
    start = time.process_time()
    found = main_text.blocks("<div class=a>x</p></b>" * 100_000 + "</div>" * 100_000)
    assert len(found) == 100_000 and time.process_time() - start < 10


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(4)
    for n in range(1, 8):
        found = [main_text.Block(f"w{i}.", (int(rng.integers(0, 9)),), 0.0, int(rng.integers(0, 2))) for i in range(n)]
        model = main_text.PageModel(rng.normal(size=main_text.FEATURES), rng.normal(size=(2, 2, 2)))

        def weight(labels):
            steps = zip(main_text._together(found), labels, labels[1:])
            return model.odds(found) @ labels + sum(model.follows[t, a, b] for t, a, b in steps)

        best = max(itertools.product((0, 1), repeat=n), key=weight)
        assert model.label(found) == [bool(x) for x in best]


def test_learns_from_labelled_pages_and_takes_odd_rows(spark):
    def page(i):
        return f"<div class=menu><p>Go {i}</p></div><div class=story><p>Text {i}.</p><p>More.</p></div><div class=menu><p>End</p></div>"

    labelled = spark.createDataFrame([(page(i), f"Text {i}.\nMore.") for i in range(30)] + [(None, "x"), ("", "")], "html string, text string")
    model = main_text.train(labelled)
    rows = [(1, "u", page(77), "x"), (1, "u", page(77), "x"), (None, None, None, "x"), (3, "u", "", "x"), (4, "u", "<div class=story>" + "<p>é.</p>" * 30_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = [tuple(r) for r in main_text.extract(pages, model).collect()]
    assert found[:4] == [(1, "u", "Text 77.\nMore.", 14)] * 2 + [(None, None, "", 0), (3, "u", "", 0)]
    assert found[4][2] == "\n".join(["é."] * 30_000)
    assert main_text.extract(pages.limit(0), model).collect() == []
