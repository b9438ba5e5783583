"""tidemark: change-data-capture refresh of current-state tables on Spark.

A change log holds one row per change image (insert, update after-image,
delete, before-image of a key change). A current-state table holds the newest
image of each key. The jobs here keep the second in step with the first:
read the increment since the table's watermark, repair primary-key changes so
old keys are not stranded, keep the newest change per key, upsert only strictly
newer images, keep deletes as tombstones, follow added and dropped columns,
and publish each new state atomically.
"""

from tidemark.spec import ChangeSpec, KeyLayout

__all__ = ["ChangeSpec", "KeyLayout"]
