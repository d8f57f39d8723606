"""Split a task's input into bounded chunks, regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator

# Cap the item count because even empty items use memory.
_MAX_CHUNK_ITEMS = 10_000


def chunk_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Yield ``items`` in order, in chunks that end once they reach or exceed ``target_size`` or hit the item cap."""
    chunk, total_size = [], 0
    for item in items:
        chunk.append(item)
        if (total_size := total_size + size_fn(item)) >= target_size or len(
            chunk
        ) == _MAX_CHUNK_ITEMS:
            yield chunk
            chunk, total_size = [], 0
    if chunk:
        yield chunk
