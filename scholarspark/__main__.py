"""The entry point for ``python -m scholarspark`` and for spark-submit."""

from scholarspark.cli import main

if __name__ == "__main__":
    main()
