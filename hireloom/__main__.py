import sys

from hireloom.cli import main

sys.exit(main())
