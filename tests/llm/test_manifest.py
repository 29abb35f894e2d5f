"""The manifest against a plain tree over the same records."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from aerostream.llm import manifest as m

SCHEMA = "id long, name string, text string, leaf string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain(rows):
    """Each record's subroot, root and the joined siblings of its proof, one tree level after the other."""
    def climb(nodes):
        proofs, paths = [""] * len(nodes), list(range(len(nodes)))
        while len(nodes) > 1:
            runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
            proofs = [p + "".join(runs[at // 16][:at % 16] + runs[at // 16][at % 16 + 1:]) for p, at in zip(proofs, paths, strict=True)]
            nodes, paths = [sha("".join(run)) for run in runs], [at // 16 for at in paths]
        return nodes[0], proofs

    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0], r[3]))
    groups = [[r for r in of] for _, of in groupby(rows, key=lambda r: r[1])]
    climbed = [climb([r[3] for r in of]) for of in groups]
    root, above = climb([subroot for subroot, _ in climbed])
    return sorted((r[3], subroot, root, sha(p + up)) for of, (subroot, proofs), up in zip(groups, climbed, above, strict=True)
                  for r, p in zip(of, proofs, strict=True))


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "a": 16, "Z": 17, "é": 257, "": 2}, {"big": 4200, "small": 1}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_manifest_is_the_tree_of_all_records(spark, sizes):
    rows = [(i, name, f"{name}{i}", sha(f"{name}{i}")) for name, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = m.manifest(table, "name", "id", "leaf")
    assert found.columns == ["id", "name", "text", "leaf", "subroot", "root", "proof"]
    digests = found.withColumn("again", m.folded(F.col("leaf"), F.col("proof"))).withColumn("proof", m.proof_digest(F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in digests) == plain(rows)
    assert all(r.again == r.root for r in digests)


def test_other_records_do_not_fit_their_proofs(spark):
    # Made-up records with repeated rows, a null key and a column named like a helper.
    rows = [(1, "a", 0, sha("x")), (1, "a", 0, sha("x")), (None, "a", 0, sha("y")), (2, None, 0, sha("z"))]
    found = m.manifest(spark.createDataFrame(rows, "id long, name string, place int, leaf string"), "name", "id", "leaf")
    broken = found.where(m.folded(F.sha2(F.lit("other"), 256), F.col("proof")) == F.col("root"))
    assert found.count() == 4 and broken.count() == 0
    assert m.manifest(spark.createDataFrame([], SCHEMA), "name", "id", "leaf").count() == 0


def test_record_digests_tell_nulls_and_lengths(spark):
    values = [("a", "bc"), ("ab", "c"), (None, "c"), ("-", "c"), ("", "c"), ("ß", None)]
    found = spark.createDataFrame(values, "x string, y string").select(m.record_digest(F.col("x"), F.col("y")).alias("d")).collect()
    field = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert [r.d for r in found] == [sha(field(x) + field(y)) for x, y in values]
