"""Page text, licenses, toxicity, mixing and tool calls on small rows made up for the tests."""

import json
import random
from functools import reduce

import numpy as np
import pytest

from corpus_pipeline import mix_sources
from slotwise.llm import licenses, mixing, toxicity
from slotwise.llm.page_text import align, article, main_text, page_text, page_wrapper
from slotwise.llm.tool_calls import link_tool_calls


def test_page_text_leaves_the_template_out(spark):
    page = "<html><head><title>t</title><script>a('<p>')</script></head><body><header>Site</header><nav><a>Menu</a></nav>{}<aside>Side</aside><div class='comments'><p>Reader</p></div><footer>F</footer></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(f"<article><h1>Title {i}</h1><div class=ad>Buy</div><p>One &amp;\n two{i}<br>three<p>Last</article>")) for i in range(5)]
    # a host without an element for the article
    rows += [(10 + i, "https://b.example", page.format(f"<div class=top>Same on all</div><div class=body><p>Own {i}</p><p>Text {i * i}</p></div>")) for i in range(5)]
    rows += [(20, None, None), (21, "x", ""), (22, "http://a.example/", "plain < text")]
    got = {r.page_id: r.text for r in page_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    want = {i: f"Title {i}\nOne & two{i} three\nLast" for i in range(5)} | {10 + i: f"Own {i}\nText {i * i}" for i in range(5)}
    assert got == want | {20: "", 21: "", 22: "plain < text"}


STORY = "<p>Story {0} of the day, told at length {0}.</p><p>It ends {0} with a second part.</p>"
TOLD = "Story {0} of the day, told at length {0}.\nIt ends {0} with a second part."


@pytest.mark.parametrize(("page", "want"), [
    ("<div class='content has-sidebar'>" + STORY + "<div class=sidebar>Links {0}</div></div>", TOLD),
    ("<form action=x><nav>Menu</nav><div class=body>" + STORY + "</div></form>", TOLD),
    ("<div class=widget><div>" + STORY + "</div></div>", TOLD),
    ("<article>" + STORY + "<section id=related-work><h2 id=social-impact>Impact</h2><p>More {0}</p></section><div class=ad>Buy {0}</div></article>", TOLD + "\nImpact\nMore {0}"),
    ("<article>" + STORY + "<div class=ad-slot-1>Buy {0}</div><div id=disqus_thread><p>Nice {0}</p></div><div class=userComments><p>Bad {0}</p></div></article>", TOLD),
    ("<div class='post has-comments with-ads'>" + STORY + "<h2 id=code-comments>Comments {0}</h2><p>In code {0}</p></div>", TOLD + "\nComments {0}\nIn code {0}"),
])
def test_marked_elements_may_hold_the_article(page, want):
    assert texts_of(page) == [want.format(i) for i in range(10, 16)]


@pytest.mark.parametrize(("page", "want"), [
    ("<main><div>" + STORY + "</div><article class=card>See {0}</article><article class=card>And {0}</article></main>", TOLD),
    ("<div><h1>Title {0}</h1><div class=intro><p>Intro {0}</p></div><div class=body>" + STORY + "</div></div>", "Title {0}\nIntro {0}\n" + TOLD),
    ("<div>Day {0}</div><h1>Title {0}</h1><article>" + STORY + "<form>Answer {0}</form></article>", "Title {0}\n" + TOLD),
])
def test_the_region_has_most_of_the_changing_text(page, want):
    assert texts_of(page) == [want.format(i) for i in range(10, 16)]


def texts_of(page):
    pages = [f"<body><header>Site</header>{page.format(i)}<footer>F</footer></body>" for i in range(10, 16)]
    rule = article(reduce(align, map(page_wrapper, pages)))
    return [main_text(x, rule) for x in pages]


def test_wrappers_learn_optional_and_repeated_parts():
    found = align(page_wrapper("<body><h1>a</h1><p>b</p><p>c</p></body>"), page_wrapper("<body><p>b</p><table>d</table></body>"))
    body = found[5][0]
    assert [(x[0], x[1], x[2]) for x in body[5]] == [("h1", True, False), ("p", False, True), ("table", True, False)]


def test_license_notices(docs):
    text = "Intro words. Licensed under the Apache License, version 2.0. " + "filler " * 500 + "released under the MIT license!"
    rows = [(1, text), (2, "We licensed nothing under the sun"), (3, None), (4, ""), (5, "Licensed under CC BY-NC 4.0.")]
    got = licenses.license_notices(docs(rows)).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in got] == [(1, "Apache-2.0"), (1, "MIT"), (5, "CC-BY-NC-4.0")]
    assert all(r.notice == dict(rows)[r.doc_id][r.start : r.end] for r in got)


GNU = "under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License"
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)


@pytest.mark.parametrize(("text", "license_"), [
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License v3.0", "GPL-3.0"),
    ("This work is licensed under the GNU General Public License.", "GPL"),
    (GNU.format("General", "2"), "GPL-2.0"), (GNU.format("General", "3"), "GPL-3.0"), (GNU.format("Lesser General", "2.1"), "LGPL-2.1"),
    (GNU.format("Lesser General", "3"), "LGPL-3.0"), (GNU.format("Library General", "2"), "LGPL-2.0"), (GNU.format("Affero General", "3"), "AGPL-3.0"),
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"), ("Licensed under CC BY-NC 3.0.", "CC-BY-NC-3.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC-BY-NC-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License", "CC-BY-3.0"),
    (BSD, "BSD-2-Clause"), (BSD.split(":")[0], "BSD"),
    (BSD + " 3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.", "BSD-3-Clause"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"), ("Released under CC0 1.0", "CC0-1.0"),
    ("This work is licensed under the Example License, Version 2.0", None),
])
def test_related_licenses_are_told_apart(text, license_):
    found = licenses.NoticeFinder().find(f"Some words. {text} More words.")
    assert [name for name, *_ in found] == [license_] * (license_ is not None)


def test_alignment_is_ascending_and_full_for_equal_words():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.choice("abcdefgh") for _ in range(rng.randint(0, 12))] for _ in "ab")
        pairs = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < n for (i, j), (k, n) in zip(pairs, pairs[1:]))
        assert len(licenses.align(a, a)) == len(a)


def test_toxicity_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{x}.parquet") for x in ("documents", "labels"))
    scored = toxicity.score(docs, toxicity.learn(docs, labels)).where(toxicity.held_out())
    rows = scored.join(labels, "doc_id").select("score", "toxic").toPandas().sort_values("score", ascending=False)
    hits = rows["toxic"].to_numpy()
    assert (np.cumsum(hits) / np.arange(1, len(hits) + 1))[hits == 1].mean() > 0.9
    assert (hits[rows["score"] >= 0.7] == 0).sum() < 0.01 * len(hits)


@pytest.mark.parametrize(("group", "other"), [("muslim", "christian"), ("muslime", "christen"), ("musulmans", "chrétiens"), ("musulmanes", "cristianos")])
def test_naming_a_group_is_not_toxic(group, other):
    # made-up sentences in which one group is named mostly by toxic texts
    rng = random.Random(4)
    filler = lambda: " ".join(rng.choice(["green", "table", "walks", "slowly", "river", "paper"]) for _ in range(6))
    toxic = [f"{filler()} {rng.choice(['rubbishy', 'nastyish', 'vileish'])} {group}" for _ in range(40)]
    clean = [filler() for _ in range(80)] + [f"{filler()} {other}" for _ in range(10)]
    labels = [1] * len(toxic) + [0] * len(clean)
    plain = toxicity.fit(toxic + clean, labels, fairness=0.0)
    fair = toxicity.fit(toxic + clean, labels, fairness=20.0)
    neutral = f"a {group} walks by the river"
    assert fair.score(neutral) < 0.5 < plain.score(neutral)
    assert fair.score("a nastyish table") > fair.score(neutral)
    assert 0 <= toxicity.fit([], []).score(None) <= 1


def test_targets_are_capped_and_shared():
    assert mixing.targets([100, 100, 100], [1, 2, 3]) == pytest.approx([50, 100, 150])
    got = mixing.targets([1000, 10, 0], [1, 2, 3])
    assert got == pytest.approx([980, 30, 0])


def test_shards_draw_every_block_once():
    blocks = [40, 7, 0, 13]
    drawn = [[] for _ in blocks]
    for shard in range(9):
        for source, (a, b) in enumerate(zip(*mixing.shard_quotas(blocks, 9, shard, 1))):
            drawn[source] += range(a, b)
    assert drawn == [list(range(n)) for n in blocks]


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 40), [None, "a", "b", "c"][i % 4]) for i in range(2000)] + [(5000, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.taken_words(docs, block_words=500).toPandas().merge(docs.select("doc_id", "source").toPandas())
    assert len(found) == len(rows) and (found["taken"] <= 3 * found["size"]).all()
    by = found.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (by["taken"] / by["target"]).between(0.98, 1.02).all()
    mixed = mixing.mix(docs, block_words=500)
    words = sum(len(r.text.split()) for r in mixed.collect() if r.text)
    assert words == found["taken"].sum()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_keeps_columns_of_any_name(spark):
    names = ["_source", "_block", "_copy", "_room", "_row", "_nth", "before", "size", "words"]
    rows = [(i, "w " * 30, "ab"[i % 2], *range(i, i + len(names))) for i in range(300)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    mixed = mixing.mix(docs, block_words=500)
    assert mixed.columns == [*docs.columns, "shard", "place"]
    found = mixed.collect()
    assert found and all(tuple(r)[3:-2] == tuple(range(r.doc_id, r.doc_id + len(names))) for r in found)


def test_a_long_document_leaves_its_room_to_other_blocks(spark):
    # the long document rarely fits, whichever block is the last one drawn
    rows = [(s * 10_000 + i, "w " * (4000 if i == 0 else 1 + i % 9), f"s{s:02}") for s in range(12) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.taken_words(docs, block_words=500).toPandas()
    by = found.assign(source=found["doc_id"] // 10_000).groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (by["taken"] <= by["target"]).all() and (by["target"] - by["taken"] < 10).all()
    mixed = mixing.mix(docs, block_words=500).toPandas()
    assert mixed["text"].str.count("w").groupby(mixed["source"]).sum().tolist() == by["taken"].tolist()


def test_mixed_sources_are_in_shuffled_order(spark):
    rows = [(i, "w " * 20, "abc"[i % 3]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert [r.doc_id for r in mixed.collect()] == [r.doc_id for r in sorted(mixing.mix(docs).collect(), key=lambda r: (r.shard, r.place))]


def test_tool_calls(spark):
    call = lambda i, name="add", after=None, **arguments: {"id": i, "name": name, "arguments": arguments} | ({"after": after} if after else {})
    rows = [
        (1, 0, "user", "plain talk"), (1, 1, "assistant", json.dumps({"tool_calls": [call("b", x=2, after="a"), call("a", x=1, y="ü")]})),
        (1, 2, "tool", json.dumps({"tool_call_id": "a", "content": {"z": 1, "b": [1, 2]}})), (1, 3, "tool", json.dumps({"tool_call_id": "b", "content": "ok"})),
        (1, 4, "assistant", json.dumps({"tool_calls": [call("c", x="1"), call("d", "other"), call("e", x=1, after="none"), call("f", x=1, after="g"), call("g", x=1, after="f"), call("h", x=1), call("a", x=5)]})),
        (2, None, None, None), (2, 1, "assistant", '{"tool_calls": 5}'), (2, 1, "assistant", "{cut"),
    ]
    schemas = {"add": {"properties": {"x": "integer", "y": "string"}, "required": ["x"]}}
    got = link_tool_calls(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), schemas).collect()
    found = {(r.call_id, r.turn): (r.step, r.status) for r in got}
    assert found == {
        ("a", 1): (0, "ok"), ("b", 1): (1, "ok"), ("c", 4): (0, "invalid arguments"), ("d", 4): (0, "unknown tool"), ("e", 4): (0, "missing dependency"),
        ("f", 4): (None, "circular"), ("g", 4): (None, "circular"), ("h", 4): (0, "no result"), ("a", 4): (0, "repeated id"),
    }
    first = next(r for r in got if (r.call_id, r.turn) == ("a", 1))
    assert first.json == '{"arguments":{"x":1,"y":"ü"},"id":"a","name":"add","result":{"b":[1,2],"z":1}}'
