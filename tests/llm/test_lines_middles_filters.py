"""Repeated lines, fill-in-middle examples and the filter audit, held against plain statements of their results.

All texts are made up here, some of them deliberately odd.
"""

import collections
import hashlib
import itertools
import re

import numpy as np
import pytest

from tillpanel.llm import fill_in_middle, filter_audit, repeated_lines

SCHEMA = "doc_id long, text string, lang string, version string, mask string, `part` int, position string"
SHARED = ["This line stands in many documents, word for word.", "\t so DOES this one, whatever the case of its letters ", "short line"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    own = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 300, n))
    texts = [None, "", "\n", "\n\n x", "<P> is a mark", "É é\r\nend", "A B " * 400, "a,b|c " * 300, "long " * 30_000]
    for i in range(30):
        lines = [own(12) for _ in range(4)] + SHARED[: i % 4] * (1 + i % 2)
        rng.shuffle(lines)
        texts.append("\n".join(lines) + "\n" * (i % 3))
    texts += [own(250)] * 12 + [SHARED[0].upper(), SHARED[0] + "\n" + SHARED[0]]
    return [(i, t, [None, "a", "b"][i % 3], "v", "m", 1, "p") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_shared_lines_stay_in_one_document(docs, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = collections.defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    want = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc_id]
        want[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    got = repeated_lines.without_repeated_lines(docs).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == want and len(got) == len(rows)
    assert sum(w[1] for w in want.values()) > 20


def test_repeated_rows_are_one_document(spark):
    line = SHARED[0]
    rows = [(1, line)] * 4 + [(2, line), (None, line), (None, None), (3, f"{line}\nmore\n{line}")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeated_lines.keep_bitmaps(table).count() == 0
    bitmaps = repeated_lines.keep_bitmaps(table.union(spark.createDataFrame([(4, f"a\n{line}")], table.schema))).collect()
    assert sorted((r.doc_id or 0, r.dropped, [tuple(x) for x in r.keep][:1]) for r in bitmaps) == [
        (0, [0], [(1, 2**31 - 2)]), (1, [0], [(1, 2**31 - 2)]), (2, [0], [(1, 2**31 - 2)]), (3, [0, 2], [(1, 1)]),
    ]
    assert repeated_lines.without_repeated_lines(table.limit(0)).count() == 0


def test_places_are_sorted_once_by_ranges(docs):
    """The pass over the sorted lines neither deals nor sorts them again."""
    plan = repeated_lines.repeated_lines(repeated_lines.line_places(docs))._jdf.queryExecution().sparkPlan().toString()
    prepared = repeated_lines.repeated_lines(repeated_lines.line_places(docs))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and prepared.count("Exchange rangepartitioning") == 1
    assert prepared.count("Exchange hashpartitioning(hash") == 1


def test_middles_are_cut_between_lines_and_restored(docs, rows):
    got = {r.doc_id: r for r in fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restored_sha256("output", "form")).collect()}
    forms = collections.Counter()
    for doc_id, text, *_ in rows:
        text, row = text or "", got[doc_id]
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        drawn = sha(f"7:{doc_id}")
        h = [int(drawn[8 * i : 8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or "<P>" in text else "spm" if h[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == (len(units), form, *sizes, output)
        assert row.output_sha256 == sha(output) and row.back == sha(text)
        forms[form] += 1
    assert len(forms) == 3
    plain = fill_in_middle.fill_in_middle(docs, fill_in_middle.Recipe(rearranged=0))
    assert {r.form for r in plain.select("form").distinct().collect()} == {"plain"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_filter_orders_match_a_run_of_every_order(spark, docs, rows):
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, len(rows), 2)] + [(0, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = {i: i % 2 or i == 0 for i in range(0, len(rows), 2)}, {i for i in range(0, len(rows), 10)}
    first, failed = {}, collections.defaultdict(list)
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words, least = re.findall(r"[^\x20\x09-\x0D]+", text), first.setdefault(text, doc_id)
        checks = (len(words) < 200, 2 * len(set(words)) < len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search("[#$%&*|]", text), least < doc_id)
        failed[lang or ""].append((doc_id, {f for f, bad in zip("ABCDE", checks, strict=True) if bad}))
    want = {}
    for part, own in failed.items():
        removed = collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                removed[name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for _, f in own) - len(gone), sum(f == {name} for _, f in own),
                    sum(bool(good.get(i)) for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
        for (p, order, step), figures in want.items():
            if p == part:
                figures.append(removed[order[step - 1]])
    counts = filter_audit.mask_counts(filter_audit.failed_filters(docs), labels)
    assert {tuple(r)[:3]: list(r)[3:] for r in filter_audit.filter_orders(counts).collect()} == want
    assert filter_audit.filter_orders(filter_audit.mask_counts(filter_audit.failed_filters(docs.limit(0)), labels)).count() == 0


def test_a_full_sketch_still_finds_all_repeats(spark, monkeypatch):
    """With far too few cells hardly a text is cleared, and the answers stay the same; null ids and repeated rows do no harm."""
    monkeypatch.setattr(filter_audit, "MOST_CELLS", 1 << 20)
    rows = [(i, f"text {i % 900}") for i in range(1000)] + [(5, "text 5"), (5, "text 0"), (None, "text 1")]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, lang string")
    repeated = filter_audit.failed_filters(table).where(f"mask & {filter_audit.REPEATED} <> 0").collect()
    assert sorted(r.doc_id for r in repeated) == [5, *range(900, 1000)]
    hashes = np.arange(1 << 19, dtype=np.int64) * 7919
    assert filter_audit.may_repeat(np.full(1 << 17, 255, np.uint8), hashes).all()
    assert not filter_audit.may_repeat(np.zeros(1 << 17, np.uint8), hashes).any()
