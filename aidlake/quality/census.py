"""Profile the XML elements in deliveries, including those dropped by the fixed schema."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from aidlake.sources.deliveries import Deliveries
from aidlake.sources.markup import XmlFragment, local_name
from aidlake.sources.scan import ExtractionSpec, scan_deliveries

_PATH_COUNT_TYPE = pa.struct({"element_path": pa.string(), "occurrences": pa.int64()})


def profile_element_paths(deliveries: Deliveries) -> DataFrame:
    """Return occurrences, file count and first/last dates per element path in loadable files."""
    counts = scan_deliveries(
        deliveries, ExtractionSpec(_count_paths, _PATH_COUNT_TYPE, [col("item.*")])
    ).rows
    return counts.groupBy("element_path").agg(
        F.sum("occurrences").alias("occurrences"),
        count_distinct("path").alias("files"),
        F.min("modified_at").cast("date").alias("first_seen"),
        F.max("modified_at").cast("date").alias("last_seen"),
    )


def _count_paths(
    parts: Iterator[XmlFragment], _counts: Counter
) -> Iterable[tuple[str, int]]:
    """Count element paths, traversing elements grouped by path to build each string only once."""
    path_counts = Counter()
    for fragment in parts:
        stack = [
            (
                "/".join(map(local_name, [*fragment.above, fragment.element.tag])),
                [fragment.element],
            )
        ]
        while stack:
            path, elements = stack.pop()
            path_counts[path] += len(elements)
            children_by_tag = defaultdict(list)
            for element in filter(len, elements):
                for child in element:
                    children_by_tag[child.tag].append(child)
            stack += [
                (f"{path}/{local_name(tag)}", children)
                for tag, children in children_by_tag.items()
            ]
    return path_counts.items()
