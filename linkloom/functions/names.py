"""Convert field names to column names, table names and path segments."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import lru_cache
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql.functions import col

from linkloom.errors import NameCollisionError

NameMapper = Callable[[str], str]

# Building an expression takes several JVM calls, and a job references the same columns many times.
EXPRESSION_CACHE_SIZE = 4096

_UNSAFE_IN_PATH = re.compile(r"[\x00-\x1f%/\\:*?\[\]{}]|^[._]")


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@lru_cache(EXPRESSION_CACHE_SIZE)
def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(quoted(name))


def header_name(name: str) -> str:
    """Format a name as a lowercase CSV header, replacing spaces with underscores and keeping punctuation."""
    return name.lower().replace(" ", "_")


def warehouse_name(name: str) -> str:
    """Normalize a name to a warehouse-safe identifier containing only a-z, 0-9 and underscores."""
    return re.sub("[^a-z0-9]", "_", name.lower())


def path_segment(name: str) -> str:
    """Percent-encode characters that would turn a name into a subdirectory, glob or hidden file."""
    return _UNSAFE_IN_PATH.sub(lambda match: f"%{ord(match.group()):02X}", name)


def collisions(names: Iterable[str], name_mapper: NameMapper) -> dict[str, list[str]]:
    """Return the source names that collide under ``name_mapper``, grouped by mapped name."""
    groups = defaultdict(list)
    for name in names:
        groups[name_mapper(name)].append(name)
    return {target: group for target, group in groups.items() if len(group) > 1}


def require_unique_names(names: Iterable[str], name_mapper: NameMapper) -> None:
    if conflicts := collisions(names, name_mapper):
        raise NameCollisionError(conflicts)


def disambiguate_names(
    names: Sequence[str],
    name_mapper: NameMapper,
    previous: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Map each name with ``name_mapper``, appending the source name's checksum to resolve collisions.

    Assignments in ``previous`` are preserved. A target previously assigned to a different source
    name can be reused only if one of the two source names equals the target itself.
    """
    require_unique_names(names, str)
    previous, assigned = previous or {}, {}
    reserved = {target for name, target in previous.items() if name != target}
    for name in sorted(
        names, key=lambda name: (name not in previous, name != name_mapper(name), name)
    ):
        target = previous.get(name, name_mapper(name))
        while (
            target in assigned
            or target in reserved
            and target not in (name, previous.get(name))
        ):
            target += f"_{crc32(name.encode()):08x}"
        assigned[target] = name
    target_by_name = {name: target for target, name in assigned.items()}
    return {name: target_by_name[name] for name in names}
