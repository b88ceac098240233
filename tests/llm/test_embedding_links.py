"""Links found through an index that knows only a small part of the vectors, against brute force."""

import numpy as np
import pytest

from twinstate.llm import embedding_links


def brute_force(rows):
    """vec_id -> number of links."""
    links = {}
    for label, dims in {(label, len(v)) for _, v, label in rows}:
        ids = [i for i, v, other in rows if (other, len(v)) == (label, dims)]
        units = np.stack([embedding_links.unit_vector(v) for i, v, other in rows if (other, len(v)) == (label, dims)])
        links |= dict(zip(ids, ((units @ units.T >= 0.93).sum(1) - 1).tolist()))
    return links


def families(seed, count, dims, spread, share, first=0):
    """Rows of random vectors; a ``share`` of them get three near copies each."""
    rng = np.random.default_rng(seed)
    scale = np.arange(1, dims + 1) ** -spread
    rows = []
    for k in range(count):
        base = embedding_links.unit_vector(rng.normal(size=dims) * scale)
        rows.append(base)
        for _ in range(3 if k < share * count else 0):
            rows.append(base + 0.3 * embedding_links.unit_vector(rng.normal(size=dims) * scale))
    return [(first + i, v.tolist(), i % 7 == 0) for i, v in enumerate(rows)]


@pytest.mark.parametrize("spread,share", [(0, 0.3), (0.5, 0.3), (0, 0.003), (0.5, 0.003)])
def test_small_sample_finds_the_links_of_all(spark, spread, share):
    rows = families(3, 4000, 64, spread, share)
    got = {r.vec_id: r.n_links for r in embedding_links.link_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label boolean"),
        sample_rows=400, trial_rows=300).collect()}
    want = brute_force(rows)
    assert got.keys() == want.keys() and all(got[i] <= want[i] for i in want)
    assert sum(got.values()) >= 0.95 * sum(want.values()) > 0


def test_every_vector_length_is_linked(spark):
    rows = families(4, 300, 16, 0, 0.5) + families(5, 200, 24, 0, 0.5, 10_000) + families(6, 4, 4, 0, 0.5, 20_000)
    got = embedding_links.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label boolean"),
                                       deviations=np.inf)
    assert {r.vec_id: r.n_links for r in got.collect()} == brute_force(rows)
