import sys

from orgframe.cli import main

sys.exit(main())
