"""Publishing a document where renaming is a copy, on a stand-in for an object store."""

from __future__ import annotations

import pytest

from reelscope.sources import filesystem


class Store:
    """Keeps objects in memory; an upload replaces its object when it is closed."""

    def __init__(self, scheme: str):
        self.scheme, self.objects, self.fails = scheme, {}, False

    def getUri(self):
        return self

    def getScheme(self):
        return self.scheme

    def create(self, path, overwrite):
        return Upload(self, str(path.toString()))


class Upload:
    def __init__(self, store: Store, path: str):
        self.store, self.path, self.data = store, path, b""

    def write(self, data: bytearray) -> None:
        if self.store.fails:
            raise OSError("connection lost")
        self.seen = dict(self.store.objects)
        self.data += bytes(data)

    def close(self) -> None:
        assert self.store.objects == self.seen  # nothing changed while the upload ran
        self.store.objects[self.path] = self.data


def test_upload_replaces_the_document_when_complete(spark, monkeypatch):
    store = Store("s3a")
    monkeypatch.setattr(filesystem, "filesystem", lambda spark, uri: store)
    monkeypatch.setattr(filesystem, "rename_replacing", None)
    uri = "s3a://bucket/reports/catalog.json"
    for text in ("first", "second é"):
        filesystem.write_text_replacing(spark, uri, text)
        assert store.objects == {uri: text.encode()}
    store.fails = True
    with pytest.raises(OSError):
        filesystem.write_text_replacing(spark, uri, "third")
    assert store.objects == {uri: "second é".encode()}
