"""A table store that fails after a number of writes, as a cancelled job would."""

from ledgerline.sources.store import TableStore


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    def __init__(self, spark, root: str, writes: int):
        super().__init__(spark, root)
        self.writes = writes

    def _count(self):
        self.writes -= 1
        if self.writes < 0:
            raise Stopped

    def replace(self, name, df, partition_by=None):
        self._count()
        return super().replace(name, df, partition_by)

    def append(self, name, df, partition_by=None):
        if self.exists(name):  # else the table is created by ``replace``
            self._count()
        return super().append(name, df, partition_by)
