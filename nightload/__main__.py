"""Entry point for ``python -m nightload``, also usable as the ``spark-submit`` application file."""

from nightload.cli import main

if __name__ == "__main__":
    main()
