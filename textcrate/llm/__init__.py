"""Operators for preparing training text: language and quality scoring, exact
and near de-duplication, licence scans, mixing, packing and chat rendering.

Every operator takes a DataFrame with the columns it names and ignores all
other columns. The functions of (spark, base_dir) at the end of each module
apply it to a whole table with production parameters. Functions that run on
executors are sent there by value, so executors need not have this package.
"""

import sys

from textcrate.session import ship_by_value

ship_by_value(sys.modules[__name__])
