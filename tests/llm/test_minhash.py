import itertools
import re

from daytide.llm.minhash import near_duplicates


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def _classes(sets, percent):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * common >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: find(i) for i in sets}


def test_classes_match_comparison_of_all_pairs(spark, prose):
    texts = []
    for family in range(12):
        words = prose(120, family).split()
        for copy in range(10):
            own = list(words)
            for k in range(copy % 5):
                own[(copy * 17 + k * 31) % 120] = f"edit{copy}x{k}"
            texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = _classes({i: _set(t) for i, t in enumerate(texts)}, 80)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == expected


def test_a_chain_of_links_is_one_class(spark, prose):
    words = prose(400, 1).split()
    docs = spark.createDataFrame([(i, " ".join(words[5 * i : 5 * i + 100])) for i in range(40)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}


def test_odd_rows(spark, odd_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].n_shingles == by_id[2].n_shingles == 0 and by_id[1].kept
    assert by_id[3].n_shingles == by_id[4].n_shingles == 1
    assert all(r.kept for r in rows)
    assert near_duplicates(odd_docs.limit(0)).count() == 0
