import sys

from jobsieve.cli import main

sys.exit(main())
