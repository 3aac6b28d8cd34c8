from __future__ import annotations

import re
from collections import Counter

from plantpulse.llm.lines import MEASURES, clean_documents
from plantpulse.llm.neardup import group_near_duplicates

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string, lang string, n_words int"


def measures(text):
    words = WORDS.findall(text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_measures_equal_a_plain_count(spark, data_root):
    texts = [None, "", " \n\t ", "a b c a b c", "a a a a", "x\u00a0y\x0bz #*\n#*\n\n #*", "é𝔸 <b>|", "1 2 3 " * 30_000]
    texts.append(" ".join(str(i % 200) for i in range(900)))  # more than fifty repeated runs
    texts += [r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(300).collect()]
    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in enumerate(texts)], COLUMNS)
    got = {r.doc_id: r for r in clean_documents(docs).collect()}
    for i, text in enumerate(texts):
        expected = measures(text or "")
        assert tuple(got[i][name] for name in MEASURES) == expected
        assert got[i].base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])


def test_shared_lines_go_and_depleted_documents_are_rejected(spark):
    own = lambda i: "\n".join(" ".join(f"w{i}x{k}x{j}" for j in range(20)) for k in range(4))
    menu = " ".join(f"menu{i}" for i in range(60))
    rows = [(i, f"{own(i)}\n  {menu.upper()} ", "a") for i in range(40)]
    rows += [(100, menu, "a"), (101, menu, "b"), (101, menu, "b")]
    rows += [(200 + i, own(999) + f"\nw{i}", "a") for i in range(60)]  # near copies of one document count once
    docs = spark.createDataFrame([(i, t, s, "en", 3) for i, t, s in rows], COLUMNS)
    repeats = group_near_duplicates(docs).where("not kept")
    got = {r.doc_id: r for r in clean_documents(docs, with_text=True, repeats=repeats).collect()}
    assert [i for i, r in got.items() if not r.kept] == [100]
    assert got[0].clean_text == own(0) and got[0].doc.n_words == 3 and got[0].doc.lang == "en"
    assert got[101].clean_text == menu and got[203].removed_chars == 0
    assert clean_documents(docs.limit(0)).collect() == []


def test_lines_on_every_page_go_however_many_pages_share(spark):
    words = lambda name, n: " ".join(f"{name}x{k}" for k in range(n))
    template = [words(name, 4) for name in ("header", "menu", "search", "login", "terms", "footer")]
    page = lambda i: "\n".join([*template[:4], words(f"p{i}a", 40), words(f"p{i}b", 40), *template[4:]])
    copied = words("c", 100).split(" ")
    copy = lambda i: "\n".join(" ".join("new" if k == 2 * i else w for k, w in enumerate(copied) if k // 20 == part) for part in range(5))
    rows = [(i, page(i), "a") for i in range(22)] + [(100 + i, copy(i), "b") for i in range(40)]
    docs = spark.createDataFrame([(*r, "en", 3) for r in rows], COLUMNS)
    repeats = group_near_duplicates(docs).where("not kept")
    got = {r.doc_id: r for r in clean_documents(docs, repeats=repeats).collect()}
    assert {got[i].removed_chars for i in range(22)} == {sum(map(len, template))}
    assert {got[100 + i].removed_chars for i in range(40)} == {0}  # one changed word each: still one document


def test_a_document_that_loses_every_line_is_rejected_whatever_its_indentation(spark):
    common = [f"shared line{i % 10}" if i < 10 else f"l{i:02} a{i:02} b{i:02} c" for i in range(60)]
    own = lambda i: "\n".join(f"{i}w{k} {i}v{k} {i}u{k}" for k in range(100))
    rows = [(i, "\n".join(common) + "\n" + own(i), "a") for i in range(25)]
    rows.append((100, "\n\n".join("    " + line for line in common), "a"))
    got = {r.doc_id: r for r in clean_documents(spark.createDataFrame([(*r, "en", 3) for r in rows], COLUMNS), with_text=True).collect()}
    assert not got[100].base_failed and got[100].clean_text.strip() == "" and not got[100].kept
    assert all(got[i].kept for i in range(25))


def test_pages_that_are_nearly_all_template_are_rejected_and_exact_copies_count_once(spark):
    words = lambda name, n: " ".join(f"{name}x{k}" for k in range(n))
    template = "\n".join(words(f"t{k}", 19) for k in range(10))
    rows = [(i, f"{template}\n{words(f'p{i}', 10)}", "a") for i in range(200)]
    rows += [(1000 + i, "\n".join(words(f"c{k}", 20) for k in range(5)), "b") for i in range(100)]
    got = clean_documents(spark.createDataFrame([(*r, "en", 3) for r in rows], COLUMNS)).collect()
    assert {r.doc_id for r in got if r.kept} == {1000 + i for i in range(100)}
