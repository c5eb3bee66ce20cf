import sys

from quarterbook.cli import main

sys.exit(main())
