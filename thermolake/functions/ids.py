"""Row identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_uuid() -> Column:
    """A random version-4 UUID per row, lower-case 8-4-4-4-12 hex.

    Spark seeds the generator per partition, so a retried task
    regenerates the same ids for the same input rows.
    """
    return F.expr("uuid()")


def uuid_from_text(c: Column) -> Column:
    """A repeatable UUID-shaped id (8-4-4-4-12) from the MD5 of ``c``."""
    h = F.md5(c)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
