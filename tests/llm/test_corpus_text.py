"""Text operators against plain Python, on small rows made up for the tests."""

import collections
import math
import os
import re
import zlib

import pytest

from cairn.llm import byte_pairs, language, near_duplicates, quality, toxicity, wrappers
from cairn.llm.folds import bounded_sample, highest_hash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 700}" for i in range(20_000))
# Made-up texts: null, empty, white space only, repeats, copies with one change, line breaks and other scripts.
TEXTS = [None, "", " \n\t ", "one", "One", "a b c d", "a b c d", LONG, LONG + " end", "x y z x y z\nx y z x y z\n\nlast line here.",
         " ".join(f"t{i}" for i in range(60)), " ".join(f"t{i}" for i in range(59)) + " changed", "Ä été 漢字 😀  x", "<|endoftext|> a  b\n\n c's"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s") for i, t in enumerate(TEXTS)] + [(3, "one", "en", "s"), (None, "lone text", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def lowered(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_encoding_equals_the_tokenizers_library(documents):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        rows = byte_pairs.round_trip(documents, file.read()).collect()
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False) == (row["text"] or "")


def test_near_duplicates_equal_all_pairs(documents):
    rows = documents.collect()
    sets = []
    for row in rows:
        words = lowered(row["text"])
        sets.append(set(zip(*(words[i:] for i in range(5)))) if len(words) >= 5 else {tuple(words)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = lambda g: [r["doc_id"] for r, x in zip(rows, group) if x == g and r["doc_id"] is not None]
    want = [(r["doc_id"], len(s), min(ids(g), default=None)) for r, s, g in zip(rows, sets, group)]
    found = near_duplicates.near_duplicates(documents).collect()
    assert sorted(map(str, want)) == sorted(str((r["doc_id"], r["n_shingles"], r["component_id"])) for r in found)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    left = near_duplicates.drop_near_duplicates(documents)
    assert left.columns == documents.columns
    assert left.where("text in ('one', 'One')").count() == 1


def test_quality_measures_equal_plain_counts(documents):
    for row in quality.text_measures(documents).collect():
        text = row["text"] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_line_rules_remove_what_is_not_prose(spark):
    prose = "This is a plain sentence of an article that should stay."
    text = "\n".join([prose, "Home | News | Sport | Contact", "All rights reserved.", "BUY!! NOW!! CHEAP!! STUFF!!", prose])
    row = quality.clean_lines(spark.createDataFrame([(text,)], "text string")).first()
    assert row["clean_text"] == f"{prose}\n{prose}" and 0.3 < row["lost"] < 0.5


def test_language_needs_letters_and_learns_from_labels(spark):
    # Invented sentences of two languages.
    rows = [(f"the house and the dog number {i} were there with them", "en") for i in range(30)] + [
        (f"das Haus und der Hund Nummer {i} waren nicht bei ihnen", "de") for i in range(30)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([("the dog was there",), ("der Hund war nicht da",), ("123 !!",), ("",), (None,)], "text string")
    found = [(r["lang_pred"], r["score"]) for r in language.predict_language(asked, model).collect()]
    assert [x for x, _ in found] == ["en", "de", "und", "und", "und"] and all(0 <= s <= 1 for _, s in found)
    assert language.predict_language(asked, None).first()["lang_pred"] == "und"


def test_toxicity_separates_held_out_texts(spark):
    # Invented insults among invented words.
    clean = [(f"a{i} calm b{i % 7} text about c{i % 5} gardens and rivers", 0) for i in range(160)]
    toxic = [(f"a{i} you are such a grobnik b{i % 7} and a zulfer c{i % 5}", 1) for i in range(60)]
    model = toxicity.fit_toxicity(spark.createDataFrame(clean + toxic, "text string, label int"), trees=5)
    asked = spark.createDataFrame([("what a grobnik you are, zulfer",), ("rivers and gardens",), ("",), (None,)], "text string")
    scores = [r["toxicity"] for r in toxicity.score_toxicity(asked, model).collect()]
    assert scores[0] >= 0.7 and max(scores[1:]) < 0.3
    assert toxicity.fit_toxicity(spark.createDataFrame(clean, "text string, label int")) is None


PAGE = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><header>Site</header><nav><a>Menu {0}</a></nav>"
        "<div class='cookie-notice'>Notice</div><div id=text><h1>Title {0}</h1><p>Fish &amp; <b>chi</b>ps\n {0}<br><p>More {0}</div>"
        "<div class='comments'><p>A reader {0}</p></div><form>Name</form><footer>Foot {0}</footer></body></html>")


def test_main_text_is_found_without_an_article_tag(spark):
    rows = [(i, "https://a.example/x", PAGE.format(i)) for i in range(5)] + [(9, None, None), (10, "bad url", ""), (11, None, "only text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in wrappers.extract_text(pages, wrappers.infer_wrappers(pages)).collect()}
    assert found == {**{i: f"Title {i}\nFish & chips {i}\nMore {i}" for i in range(5)}, 9: "", 10: "", 11: "only text"}


def extracted(spark, htmls):
    pages = spark.createDataFrame([(i, "https://b.example/x", h) for i, h in enumerate(htmls)], "page_id long, url string, html string").repartition(5)
    return [r["text"] for r in wrappers.extract_text(pages, wrappers.infer_wrappers(pages)).orderBy("page_id").collect()]


def test_template_texts_go_from_marked_and_unmarked_pages_of_a_host(spark):
    # Made-up pages: a menu without a telltale name, and a text that every article repeats.
    menu = "<div><p>Home</p><p>Prices</p></div>"
    marked = [f"<body>{menu}<article><p>Story {i}</p><p>Read more on our site</p></article></body>" for i in range(5)]
    unmarked = [f"<body>{menu}<div><p>Tale {i}</p></div></body>" for i in range(5)]
    assert extracted(spark, marked + unmarked) == [f"Story {i}" for i in range(5)] + [f"Tale {i}" for i in range(5)]


def test_a_text_of_one_page_is_no_template(spark):
    # Made-up pages, of which one has a heading between its paragraphs.
    pages = [f"<body><div><p>One {i}</p>{'<h2>Summary</h2>' * (i == 2)}<p>Two {i}</p></div></body>" for i in range(6)]
    assert extracted(spark, pages) == [f"One {i}\n" + "Summary\n" * (i == 2) + f"Two {i}" for i in range(6)]


def test_every_template_of_a_host_has_its_region(spark):
    # Made-up pages: one template in ten pages, and a menu longer than most pages.
    menu = "<div>" + "".join(f"<p>Entry {i}</p><i>x</i>" for i in range(900)) + "</div>"
    pages = [f"<body>{menu}<div class={'rare' if i % 10 == 0 else 'usual'}><p>Text {i}</p></div></body>" for i in range(40)]
    assert extracted(spark, pages) == [f"Text {i}" for i in range(40)]


def test_a_paragraph_keeps_its_text_before_a_button():
    page = "<article><p>Some text <button>Copy</button></p><ul><li>An item<select><option>1</select></li></ul></article>"
    assert wrappers.main_text(page, [], set()) == "Some text\nAn item"


def test_wrappers_hold_repeated_and_optional_groups():
    pages = ["<ul><li>a</li><li>b</li></ul><p>x</p>", "<ul><li>c</li></ul><i>new</i><p>y</p>", "<ul><li>d</li><li>e</li><li>f</li></ul><p>z</p>"]
    assert wrappers.write_expression(wrappers.infer_wrapper(pages)) == "<ul>(<li>#</li>)+</ul>(<i>new</i>)?<p>#</p>"


def test_crc_folds(documents):
    from cairn.llm.folds import held_out

    for row in documents.select("doc_id", held_out("doc_id").alias("out")).where("doc_id is not null").collect():
        assert row["out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar'><p>Own text.</p><div class='sidebar'>Menu</div></body>",
    "<body class='post comments-open'><div><p>Own text.</p></div><nav>Menu</nav></body>",
    "<body><article class='post tag-social'><p>Own text.</p></article><div id=comments><article class=comment>Nice!</article></div></body>",
    "<div class='with-sidebar'><div class='row'><p>Own text.</p></div><footer>Imprint</footer></div>",
])
def test_names_of_a_page_do_not_hide_its_text(page):
    assert wrappers.main_text(page, [], set()) == "Own text."


def test_headings_that_articles_share_are_kept(spark):
    recipes = [f"<body><div><div>Good Food</div><div><h1>Dish {i}</h1><h2>Ingredients</h2><p>{i} eggs</p><h2>Method</h2><p>Boil them {i} minutes.</p></div><div>Write to us</div></div></body>" for i in range(6)]
    pages = spark.createDataFrame([(i, f"http://recipes.example/{i}", page) for i, page in enumerate(recipes)], "page_id long, url string, html string")
    found = wrappers.extract_text(pages, wrappers.infer_wrappers(pages)).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        i: f"Dish {i}\nIngredients\n{i} eggs\nMethod\nBoil them {i} minutes." for i in range(6)}


def test_samples_keep_their_size_at_any_number_of_rows(spark):
    for n in (200_001, 10 ** 9, 10 ** 14):
        assert abs((highest_hash(n, 200_000) + 2 ** 63) / 2 ** 64 * n - 200_000) < 1
    sample = bounded_sample(spark.range(5000), ["id"], 700)
    assert 600 < sample.count() <= 700
    assert sorted(sample.collect()) == sorted(bounded_sample(spark.range(5000).repartition(7), ["id"], 700).collect())
