"""Column expressions: parsing, cleaning, calendar and formatting helpers.

Each helper returns a native Spark ``Column`` so it stays inside whole-stage
code generation; none of them runs Python per row.
"""

from berthline.functions.dates import *
from berthline.functions.numbers import *
from berthline.functions.text import *
