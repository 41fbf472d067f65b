import sys

from quotemill.cli import main

sys.exit(main())
