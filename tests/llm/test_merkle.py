import random
from hashlib import sha256

from pyspark.sql import functions as F

from daytide.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes):
    """The top of ``nodes`` and each node's siblings on the way, one level after another."""
    proofs, members = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    proofs[leaf] += "".join(nodes[j] for j in run if j != i)
        nodes = [_hash(*(nodes[j] for j in run)) for run in runs]
        members = [[leaf for j in run for leaf in members[j]] for run in runs]
    return nodes[0], proofs


def _check(rows, docs):
    by_lang = {}
    for row in docs:
        by_lang.setdefault(row.lang, {}).setdefault(row.doc_id, []).append(_leaf(row))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: _tree([min(leaves) for _, leaves in sorted(by_lang[lang].items())]) for lang in langs}
    root, above = _tree([trees[lang][0] for lang in langs])
    found = {(r.lang, r.doc_id): r for r in rows}
    assert len(found) == len(rows) == sum(map(len, by_lang.values()))
    for lang, upper in zip(langs, above, strict=True):
        for (doc_id, leaves), own in zip(sorted(by_lang[lang].items()), trees[lang][1], strict=True):
            r = found[lang, doc_id]
            assert (r.leaf, r.copies, r.subroot, r.root, r.proof) == (min(leaves), len(leaves), trees[lang][0], root, _hash(own + upper))


def _docs(spark, n):
    rng = random.Random(n)
    ids = rng.sample(range(-50, 3 * n), n - 3) + [2**62, -(2**63), 2**63 - 1]
    rows = [(i, rng.choice(["a", None]), rng.choice(["en", "en", "de", "é", "", None]), i % 7 or None, rng.choice([None, "", "ü x"]), "x") for i in ids]
    return spark.createDataFrame(rows + rows[:5], SCHEMA)


def test_proofs_equal_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "SLOTS", 4)
    docs = _docs(spark, 150)
    # Functions sent to tasks find the sizes in the module there, so the trees are built here.
    rows = merkle.manifest(docs).withColumn("proof", merkle.proof_digest(F.col("path")))
    monkeypatch.undo()
    _check(_docs_manifest(spark, docs), docs.collect())
    assert rows.columns[:4] == ["doc_id", "lang", "copies", "leaf"]


def _docs_manifest(spark, docs):
    return merkle.manifest(docs).withColumn("proof", merkle.proof_digest(F.col("path"))).collect()


def test_changed_rows_are_found(spark):
    docs = _docs(spark, 2500).withColumn("lang", F.lit("en"))
    changed = F.col("doc_id") % 5 == 0
    copy = docs.filter("doc_id <> 7").withColumn("source", F.when(changed, "b").otherwise(F.col("source")))
    rows = merkle.manifest(docs, copy).withColumn("proof", merkle.proof_digest(F.col("path"))).collect()
    _check(rows, docs.collect())
    for r in rows:
        assert r.verified == (r.doc_id % 5 != 0 and r.doc_id != 7) == (r.folded_root == r.root)


def test_empty_and_single(spark):
    docs = _docs(spark, 10)
    assert merkle.manifest(docs.limit(0)).count() == 0
    assert merkle.manifest(docs.withColumn("doc_id", F.lit(None).cast("long"))).count() == 0
    one = merkle.manifest(docs.limit(1)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.path == [] and one.verified
