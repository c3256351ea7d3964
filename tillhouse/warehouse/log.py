"""An append-only log of small records, each written atomically as a JSON file."""

import json
import threading
from collections.abc import Callable
from datetime import datetime

from tillhouse.sources.files import FileStore


class AppendOnlyLog:
    """Passes each record to ``apply`` once, in order, so append cost is independent of log size."""

    def __init__(self, files: FileStore, folder: str, apply: Callable[[dict], None]):
        self._files = files
        self._folder = folder
        self._apply = apply
        self._length = 0
        self._lock = threading.RLock()

    def catch_up(self) -> None:
        """Read and apply the records appended by other sessions."""
        with self._lock:
            while self._files.exists(self._next_path()):
                self._take(self._files.read_text(self._next_path()))

    def append(self, **record) -> None:
        payload = json.dumps(record, default=datetime.isoformat)
        with self._lock:
            self.catch_up()
            self._files.write_new(self._next_path(), payload)
            self._take(payload)

    def _take(self, payload: str) -> None:
        self._apply(json.loads(payload))
        self._length += 1

    def _next_path(self) -> str:
        return f"{self._folder}/{self._length:010d}.json"
