"""Main text of pages, and near-duplicate vectors."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa

from forumlens.llm import embedding_dedup, main_text


def test_blocks_without_declared_noise():
    page = ('<body><header>Site</header><div class="ad">buy</div><article><h1>T &amp; U</h1><p>a <b>b<br>c<p>d</p>'
            '<script>"</p>"</script><![foo[x]]><section class="comments"><p>no</section></article><footer>f')
    assert [b[1] for b in main_text.page_blocks(page)] == ["T & U", "a b c", "d"]
    assert main_text.page_blocks(None) == [] and main_text.page_blocks("a < b <") == [(">".join([""]), "a < b <", False)]


def test_odd_markup_keeps_the_text():
    said = lambda page: [b[1] for b in main_text.page_blocks(page)]
    assert said('<body class="single has-sidebar"><article class="post no-comments"><p>Hello</article>') == ["Hello"]
    assert said('<body><form><nav>Menu</nav><div><p>Hello</p></div></form></body>') == ["Hello"]
    assert said('<form>Search</form><article>Text<section><article>A comment</article></section></article>') == ["Text"]
    assert said("<article><section><article><p>Hello</article></section></article>") == ["Hello"]
    assert said('<p>Read <a class="related">this</a> now</p><p class=a">Hello</p>') == ["Read this now", "Hello"]
    assert said("Hello <a href='x") == ["Hello"]


def test_broken_markup_takes_linear_time():
    start = time.process_time()
    for piece in ("<a ", '<a x="', "<script ", "<!", "<p>", "<a x='>", "<div class=\""):
        main_text.page_blocks(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 30


def test_repeated_branches_go_inside_articles_too(spark):
    page = lambda i: f'<article><div class="text">Story {i}</div><div class="box">Written by our staff</div></article>'
    rows = [(i, "http://a.example/", page(i)) for i in range(40)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.text for r in found.collect()} == {f"Story {i}" for i in range(40)}
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_repeated_branches_go_from_pages_without_landmarks(spark):
    page = lambda i: f'<body><div class="top">Same words</div><div class="text"><p>Story {i}<p>about {i * 7}</div></body>'
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(12)] + [(20, None, None), (21, "http://[x", "<p>alone")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Story {i}\nabout {i * 7}" for i in range(12)}, 20: "", 21: "alone"}


def test_copies_of_a_page_are_no_template(spark):
    inside = lambda i: f'<body><article><div class="entry"><p>Story {i}</p><ul><li>point</ul></div></article></body>'
    bare = lambda i: f'<body><div class="top">Same words</div><div class="text"><p>Story {i}</div></body>'
    rows = [(i, f"http://a.example/{i}", inside(0)) for i in range(40)]
    rows += [(100 + i, f"http://b.example/{i}", bare(i % 12)) for i in range(240)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: "Story 0\npoint" for i in range(40)}, **{100 + i: f"Story {i % 12}" for i in range(240)}}


def test_a_vector_of_another_width_leaves_the_links_of_its_group(spark):
    rng = np.random.default_rng(6)
    centre = rng.normal(size=64)
    vectors = [(centre + rng.normal(size=64) * 0.01).tolist() for _ in range(20)]
    rows = [(i, v, 0) for i, v in enumerate([*vectors, vectors[0][:63]])]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert found == {**{i: (19, 0) for i in range(20)}, 20: (0, 20)}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(6, 16))
    vectors = [(centre[i % 6] + rng.normal(size=16) * 0.05 * (i % 4)).tolist() for i in range(90)]
    rows = [(i, v, i % 6 % 2) for i, v in enumerate(vectors)]
    rows += [(90, None, 0), (91, [0.0] * 16, 0), (92, [float("nan")] * 16, 0), (93, vectors[0], None), (94, vectors[0], 0), (95, [], 1)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    sound = [*range(90), 94]
    unit = {i: np.array(rows[i][1]) / np.linalg.norm(rows[i][1]) for i in sound}
    true = {i: sum(j != i and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93 for j in sound) for i in sound}
    assert len(found) == len(rows) and all(found[i].n_links <= true[i] for i in sound)
    assert sum(found[i].n_links for i in sound) >= 0.9 * sum(true.values())
    assert all(found[i].n_links == 0 and found[i].kept for i in (90, 91, 92, 93, 95)) and found[94].component_id == 0


def test_vectors_that_only_probe_a_bucket_are_neither_counted_nor_linked():
    """Counts and links come from the same pairs: here two near vectors meet in a third one's bucket."""
    vectors, codes = [(1.0, 0.0), (1.0, 0.1), (0.0, 1.0)], [(1, 9, 2), (3, 9, 4), (9, 5, 6)]

    def compared(codes):
        cell = pa.table({"bucket": [9] * 3, "node": [1, 2, 3], "copies": [1] * 3, "block": [0] * 3, "low": [0] * 3,
                         "high": [0] * 3, "vector": [np.array(v).tobytes() for v in vectors],
                         "codes": [np.array(c).tobytes() for c in codes]})
        return sorted(map(str, embedding_dedup.compare_cell(cell).to_pylist()))

    assert compared(codes) == []
    owned = compared([(9, 1, 2), *codes[1:]])
    assert owned == sorted(str({"node": n, "other": o, "links": k}) for n, o, k in ((1, None, 1), (2, None, 1), (2, 1, 0)))
