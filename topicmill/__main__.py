"""Entry point for ``python -m topicmill`` and for ``spark-submit``."""

import sys

from topicmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
