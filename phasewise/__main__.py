"""Run one job from the command line and print its result.

Usage: python -m phasewise <job> <data_dir> [name=value ...]
"""

import sys

from pyspark.sql import SparkSession

from phasewise import jobs


def _value(text: str):
    lowered = text.lower()
    if lowered in ("true", "false"):
        return lowered == "true"
    if lowered in ("none", "null"):
        return None
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__.strip())
        return 2
    name, data_dir, *params = argv
    job = getattr(jobs, name, None)
    if job is None or name.startswith("_"):
        print(f"unknown job {name!r}")
        return 2
    kwargs = dict((k, _value(v)) for k, v in (p.split("=", 1) for p in params))
    spark = SparkSession.builder.appName(f"phasewise {name}").getOrCreate()
    job(spark, data_dir, **kwargs).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
