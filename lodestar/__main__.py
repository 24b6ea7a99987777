"""Command line for the nine original batch jobs, with their positional arguments.

    python -m lodestar sort <input> <output> [partitions]
    python -m lodestar grep <input> <keyword> <output> [partitions]
    python -m lodestar wordcount <input> <output> [partitions]
    python -m lodestar nbtrain <input> <model> [partitions]
    python -m lodestar nbclassify <input> <model> <output> [partitions]
    python -m lodestar components <input> [partitions]
    python -m lodestar pagerank <input> <rounds> <output> [partitions]
    python -m lodestar als <input> <rank> <rounds> [partitions]
    python -m lodestar kmeans <input> <k> <max_rounds> [partitions]

Inputs are text files or Parquet landing tables with a ``line`` column.
"""

from __future__ import annotations

import sys

from lodestar.plans.corpus import run_grep, run_sort, run_word_count
from lodestar.plans.graphs import run_components, run_pagerank
from lodestar.plans.ratings import run_als
from lodestar.plans.textmodel import run_classify, run_train
from lodestar.plans.vectors import run_kmeans
from lodestar.session import build_session, new_work_dir

USAGE = __doc__


def _opt(args: list[str], i: int) -> int | None:
    return int(args[i]) if len(args) > i else None


def main(argv: list[str]) -> int:
    if not argv or argv[0] in ("-h", "--help"):
        print(USAGE)
        return 0
    job, a = argv[0], argv[1:]
    spark = build_session(f"lodestar-{job}")
    if job == "sort":
        run_sort(spark, a[0], a[1], _opt(a, 2))
    elif job == "grep":
        run_grep(spark, a[0], a[1], a[2], _opt(a, 3))
    elif job == "wordcount":
        run_word_count(spark, a[0], a[1], _opt(a, 2))
    elif job == "nbtrain":
        run_train(spark, a[0], a[1], _opt(a, 2))
    elif job == "nbclassify":
        run_classify(spark, a[0], a[1], a[2], _opt(a, 3))
    elif job == "components":
        r = run_components(spark, a[0], _opt(a, 1), new_work_dir(spark, "edge-rejects")).first()
        print(f"vertices: {r['n_vertices']}  components: {r['n_components']}  "
              f"edges: {r['n_edges']}  rejected lines: {r['n_rejected']}")
    elif job == "pagerank":
        _, n_sources = run_pagerank(spark, a[0], int(a[1]), a[2], _opt(a, 3))
        print(f"distinct sources (links loaded): {n_sources}")
    elif job == "als":
        saved = new_work_dir(spark, "als")
        factors = run_als(spark, a[0], int(a[1]), int(a[2]), _opt(a, 3), saved)
        print(f"factors: {factors.count()}, saved in {saved}")
    elif job == "kmeans":
        rejects = new_work_dir(spark, "vector-rejects")
        out = run_kmeans(spark, a[0], int(a[1]), int(a[2]), _opt(a, 3), rejects, dimensions=None).collect()
        print(f"WSSSE: {out[0]['wssse'] if out else 0.0}, rejected lines in {rejects}")
    else:
        print(USAGE)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
