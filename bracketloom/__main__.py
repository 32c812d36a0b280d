import sys

from bracketloom.cli import main

sys.exit(main())
