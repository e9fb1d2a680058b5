import sys

from staysift.cli import main

sys.exit(main())
