"""Source extract: declared schemas, typed readers and table sinks."""

from .reader import Source, read_table, table_path
from .schemas import (ARTICLE_INSERTS, FEED_REFERENCES, INSERT_TIME, MODEL_TABLES, REFERENCES, SOURCE_TABLES,
                      TableSpec)

__all__ = ["Source", "read_table", "table_path", "ARTICLE_INSERTS", "FEED_REFERENCES", "INSERT_TIME", "MODEL_TABLES",
           "REFERENCES", "SOURCE_TABLES", "TableSpec"]
