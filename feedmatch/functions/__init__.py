"""Column expressions shared by the operators: parsing, domain tests, formatting, draws.

Everything here returns a :class:`pyspark.sql.Column` built from Spark built-ins, so it
runs inside whole-stage code generation with no Python in the hot path.
"""

from feedmatch.functions.draws import uniform_draw
from feedmatch.functions.formatting import money_text, timestamp_text
from feedmatch.functions.parsing import agrees, in_domain, is_blank, typed, verdict

__all__ = ["agrees", "in_domain", "is_blank", "money_text", "timestamp_text", "typed",
           "uniform_draw", "verdict"]
