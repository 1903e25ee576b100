import sys

from feedwright.cli import main

sys.exit(main())
