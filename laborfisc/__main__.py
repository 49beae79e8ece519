"""Run a job with `python -m laborfisc`, or pass this file to spark-submit."""

from laborfisc.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
