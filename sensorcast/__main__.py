"""Command line: ``python -m sensorcast list`` or ``python -m sensorcast run JOB DATA_DIR [OUT]``."""

from __future__ import annotations

import sys

from sensorcast.plans import catalog
from sensorcast.session import build_session


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in ("list", "run"):
        print(__doc__)
        return 2
    if argv[0] == "list":
        for name, job in sorted(catalog.JOBS.items()):
            doc = (job.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if len(argv) < 3 or argv[1] not in catalog.JOBS:
        print("usage: python -m sensorcast run JOB DATA_DIR [OUT]")
        return 2
    spark = build_session()
    df = catalog.JOBS[argv[1]](spark, argv[2])
    if len(argv) > 3:
        df.write.parquet(argv[3])
    else:
        df.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
