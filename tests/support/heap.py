"""Helpers for checking that the driver JVM releases unused heap memory."""

_BALLAST_BYTES = 1 << 30
# With default JVM settings, a full GC leaves the committed heap at more than three times the used heap.
_MAX_HEAP_TO_USED_RATIO = 3


class HeapMonitor:
    """Inflate the heap with garbage and record in ``shrunk`` whether it has shrunk by each check."""

    def __init__(self, spark):
        self.spark = spark
        self.runtime = spark._jvm.Runtime.getRuntime()
        self.shrunk = []
        self._bloat()

    def look(self):
        """Record whether the heap has shrunk, then inflate it again."""
        total = self.runtime.totalMemory()
        self.shrunk.append(
            total
            < min(
                self.bloated,
                _MAX_HEAP_TO_USED_RATIO * (total - self.runtime.freeMemory()),
            )
        )
        self._bloat()

    def before(self, func):
        """Wrap ``func`` to check the heap before each call."""

        def wrapper(*args):
            self.look()
            return func(*args)

        return wrapper

    def _bloat(self):
        ballast = self.spark._jvm.StringBuilder(_BALLAST_BYTES)
        self.bloated = self.runtime.totalMemory()
        # Py4J releases object references with a delay, so drop the backing buffer explicitly.
        ballast.trimToSize()
