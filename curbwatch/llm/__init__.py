"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface; `jobs` applies them
to the tables of a folder.  Nothing outside this package imports it."""

import sys

from curbwatch.session import ship_module

# The functions that run in tasks travel with them, so executors need no copy of this package.
ship_module(sys.modules[__name__])
