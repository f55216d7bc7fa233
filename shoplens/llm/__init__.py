"""Operators that prepare text collections for training language models.

Nothing else in the library imports this subpackage. Its functions are sent to Python
workers by value, so executors need not have the package installed.
"""

import sys

from shoplens.session import ship_by_value

ship_by_value(sys.modules[__name__])
