"""The Merkle manifest against trees built plainly, node by node."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import manifest
from tillroll.llm.manifest import address, grow, siblings, verify_rows


def _h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([_h(*out[-1][i : i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def test_storage_order_splits_at_half_height():
    order = [address(4, depth, np.arange(1 << depth)).tolist() for depth in range(4)]
    assert order == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]
    for levels in range(1, 12):
        places = np.concatenate([address(levels, depth, np.arange(1 << depth)) for depth in range(levels)])
        assert sorted(places) == list(range((1 << levels) - 1))


@pytest.mark.parametrize("count", [1, 2, 3, 5, 8, 13])
def test_subtree_and_siblings(count):
    leaves = [_h(str(i)) for i in range(count)]
    height = (count - 1).bit_length()
    nodes, levels = grow([leaf.encode() for leaf in leaves], height), _levels(leaves)
    for up, level in enumerate(levels):
        assert nodes[address(height + 1, height - up, np.arange(len(level)))].tolist() == [node.encode() for node in level]
    for leaf, path in enumerate(siblings(nodes, np.arange(count))):
        want = [level[(leaf >> up) ^ 1] if (leaf >> up) ^ 1 < len(level) else "" for up, level in enumerate(levels[:-1])]
        assert [step[1:] for step in path] == want
        assert manifest.fold(leaves[leaf], path) == levels[-1][0]


def test_proofs_through_several_tiers(spark):
    # Made-up rows: 37 in one group, a lone one, some without a group, an id twice.
    rows = [(i, "en", "x" * (i % 5)) for i in range(37)] + [(5, "de", None)] + [(i, None, "é") for i in (3, 1, 2)] + [(3, "en", "xxx"), (None, "en", "")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns({"tree": F.lit(1), "position": F.lit("clash"), "digest": F.lit(0)})
    columns = [F.col("doc_id"), F.col("lang"), F.col("text")]
    claimed = [*columns[:2], F.when(F.col("doc_id") == 11, "other").otherwise(F.col("text"))]
    got = verify_rows(df, columns, claimed, height=2).collect()

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _h(*map(value, row))))
    tops = {name: _levels([leaf for *_, leaf in sorted(groups[name])]) for name in groups}
    root = _levels([tops[name][-1][0] for name in (None, "de", "en")])[-1][0]
    assert len(got) == len(rows) and {row.root for row in got} == {root}
    assert sorted((row.leaf, row.subroot) for row in got) == sorted((leaf, tops[name][-1][0]) for name in groups for *_, leaf in groups[name])
    assert [row.doc_id for row in got if not row.verified] == [11]
    assert all((row.folded_root == root) == row.verified for row in got)
    alone = next(row for row in got if row.doc_id == 5 and row.leaf == row.subroot)
    # The third root has no partner, so its digest is what stands beside the first two.
    assert alone.proof_sha256 == _h(tops[None][-1][0], _h(tops["en"][-1][0]))


def test_one_row_and_no_row(spark):
    df = spark.createDataFrame([(1, None, "a")], "doc_id long, lang string, text string")
    one = verify_rows(df, [F.col("text")], [F.col("text")]).first()
    assert one.verified and one.leaf == one.subroot == one.root == _h("1:a") and one.proof_sha256 == _h("")
    assert verify_rows(df.limit(0), [F.col("text")], [F.col("text")]).count() == 0
