"""Quality rules and line dedup against plain Python and planted boilerplate."""

from __future__ import annotations

import random
import re
from collections import Counter

from tunefold.llm import line_dedup, quality


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics_match_a_plain_count(make_docs):
    rng = random.Random(1)
    pieces = ["a b c d e f g h", "one", "é#", "\t", "\n", " ", " ", "x " * 9, "line two\nline two\n"]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "w " * 30_000), (5, rows[5][1])]
    expected = Counter((i, *statistics(t)) for i, t in rows)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality.judge_documents(make_docs(rows)).select(*names).collect()
    assert Counter(map(tuple, found)) == expected


def prose(rng, n):
    return " ".join(f"w{rng.randint(0, 10**9)}" for _ in range(n))


def test_documents_of_frequent_lines_are_rejected_and_copies_are_not(make_docs):
    rng = random.Random(2)
    notices = [prose(rng, 15) for _ in range(12)]
    rows = [(i, f"{notices[0]}\n{prose(rng, 60)}") for i in range(40)]
    rows += [(100 + i, "\n".join(rng.sample(notices, 5))) for i in range(150)]
    copied = "\n".join(prose(rng, 12) for _ in range(4))
    rows += [(300 + i, copied) for i in range(50)]
    kept = {r.doc_id for r in quality.keep_good_documents(make_docs(rows)).collect()}
    assert kept == {*range(40), *range(300, 350)}


def test_inner_lines_of_a_fixed_block_are_frequent(make_docs):
    rng = random.Random(11)
    menu = "\n".join(prose(rng, 12) for _ in range(6))
    rows = [(i, f"{prose(rng, 3)}\n{menu}\n{prose(rng, 3)}") for i in range(25)]
    rows += [(100 + i, f"{menu}\n{prose(rng, 90)}") for i in range(5)]
    kept = {r.doc_id for r in quality.keep_good_documents(make_docs(rows)).collect()}
    assert kept == set(range(100, 105))


def test_lines_of_many_sites_are_cut(make_docs):
    rng = random.Random(3)
    rows = [(i, f"Shared notice\n{prose(rng, 9)}\n\n{prose(rng, 9)}", f"site{i % 8}") for i in range(32)]
    few = [(50 + i, f"Local notice\n{prose(rng, 9)}\n{prose(rng, 9)}", f"site{i % 7}") for i in range(21)]
    copied = "\n".join(prose(rng, 5) for _ in range(3))
    copies = [(100 + i, copied, f"site{i}") for i in range(20)]
    odd = [(200, None, None), (201, "", "site1"), (202, " shared NOTICE\t", "site2")]
    docs = make_docs(rows + few + copies + odd)
    found = {r.doc_id: r for r in line_dedup.remove_boilerplate_lines(docs).collect()}
    assert all(found[i].text == t.split("\n", 1)[1] and found[i].n_removed_lines == 1 for i, t, _ in rows)
    assert all(found[i].text == t and found[i].n_removed_lines == 0 for i, t, _ in few + copies)
    assert found[200].text is None and found[201].text == "" and found[202].text == ""
    assert found[0].line == "x"


def test_notices_of_several_lines_are_cut_whole(make_docs):
    rng = random.Random(12)
    notice = "\n".join(prose(rng, 4) for _ in range(5))
    rows = [(i, f"{prose(rng, 9)}\n{notice}\n{prose(rng, 9)}", f"site{i}") for i in range(8)]
    found = {r.doc_id: r for r in line_dedup.remove_boilerplate_lines(make_docs(rows)).collect()}
    assert all(found[i].text == t.replace(f"{notice}\n", "") and found[i].n_removed_lines == 5 for i, t, _ in rows)


def test_empty_tables(make_docs):
    assert quality.judge_documents(make_docs([])).count() == 0
    assert line_dedup.remove_boilerplate_lines(make_docs([])).count() == 0
