"""The Merkle manifest against trees built in plain Python."""

import hashlib
import zlib

import pytest

from ledgerwatch.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, size int, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes, fanout):
    """The root of a list of digests, and the siblings (left, right) of each on the way up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf].append(("".join(nodes[run.start : i]), "".join(nodes[i + 1 : run.stop])))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [sha(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append((row[0], leaf_of(*row)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        leaves = sorted(groups[source], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees.append((leaves, *climb([leaf for _, leaf in leaves], fanout)))
    root, above = climb([subroot for _, subroot, _ in trees], fanout)
    return [
        (doc_id, leaf, subroot, root, path + upper)
        for (leaves, subroot, paths), upper in zip(trees, above, strict=True)
        for (doc_id, leaf), path in zip(leaves, paths, strict=True)
    ]


def odd_rows():
    """A large source, small ones, one without a name, repeated rows and rows without an id."""
    rows = [(i, f"text {i}\nend", "en", "big", i) for i in range(50)]
    rows += [(100 + i, "é" * i, None, f"s{i % 4}", None) for i in range(11)]
    rows += [(200, None, "en", None, 0), (201, "", "en", "", 0), (202, "a", "en", "ü", 1), (None, "x", "en", "big", 1)]
    return [*rows, rows[3], rows[3], (3, "another text", "en", "big", 1)]


@pytest.mark.parametrize("fanout", [2, 3, 5])
def test_manifest_matches_trees_in_plain_python(spark, fanout):
    rows = odd_rows()
    docs = spark.createDataFrame([(*r, "clash", 7, "clash") for r in rows], SCHEMA).repartition(5)
    got = merkle.manifest(docs, fanout=fanout).collect()
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in got]
    assert sorted(found, key=str) == sorted(expected(rows, fanout), key=str)


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "a", None, "s", 1, "", 0, "")], SCHEMA)
    [only] = merkle.manifest(docs).collect()
    assert only.leaf == only.subroot == only.root == leaf_of(1, "a", None, "s", 1) and only.path == []
    assert merkle.manifest(docs.limit(0)).count() == 0


def test_changed_documents_do_not_verify(spark, scratch_dir):
    rows = odd_rows()
    docs = spark.createDataFrame([r for r in rows if r[0] is not None], SCHEMA.split(", path")[0])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    got = merkle.manifest_job(spark, scratch_dir).collect()
    proofs = {(i, leaf): sha(*[a + b for a, b in path]) for i, leaf, _, _, path in expected([r for r in rows if r[0] is not None], 3)}
    texts = {leaf_of(*r): r[1] for r in rows}
    assert len(got) == docs.count() and any(not r.verified for r in got)
    for r in got:
        changed = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (texts[r.leaf] or "")
        assert r.verified == (not changed) and (r.folded_root == r.root) == r.verified
        assert r.proof_sha256 == proofs[r.doc_id, r.leaf] or texts[r.leaf] == "text 3\nend"
