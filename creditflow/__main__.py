import sys

from creditflow.cli import main

sys.exit(main())
