"""Command-line jobs and result targets."""

import os

from adrlens import cli
from tests.conftest import data_dir


def test_export_command_writes_chunks(spark, scratch):
    out = os.path.join(scratch, "chunks")
    assert cli.main(["export", "--input", data_dir("sf0.001"), "--output", out, "--chunk-size", "1000"]) == 0
    assert sorted(n for n in os.listdir(out) if n.startswith("chunk=")) == ["chunk=1", "chunk=2", "chunk=3"]


class _Recorder:
    """Stands in for a DataFrame writer and records what it is given."""

    def __init__(self):
        self.calls = []

    def format(self, f):
        self.calls.append(("format", f))
        return self

    def mode(self, m):
        self.calls.append(("mode", m))
        return self

    def options(self, **kw):
        self.calls.append(("options", kw))
        return self

    def option(self, k, v):
        self.calls.append(("option", k, v))
        return self

    def save(self, *path):
        self.calls.append(("save", path))


class _Frame:
    def __init__(self):
        self.write = _Recorder()
