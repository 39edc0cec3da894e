"""orepass: enrichment and validation of mine haulage movements on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark
built-ins, so Catalyst prunes, pushes down and plans the joins, and the work
scales out with the movements table.
"""

from orepass.config import EnrichConfig

__all__ = ["EnrichConfig"]
