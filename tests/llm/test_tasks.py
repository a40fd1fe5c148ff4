"""The files that tasks write and read."""

import pytest

from geomarts.llm import tasks


def test_only_hadoops_names_for_s3_are_respelled():
    # These addresses are made up for the test.
    assert tasks.to_arrow_uri("s3a://corpus/s3a://x") == "s3://corpus/s3a://x"
    for uri in (
        "s3://corpus/x",
        "hdfs://name-node/s3a://x",
        "file:/corpus/two%20words",
    ):
        assert tasks.to_arrow_uri(uri) == uri


def test_a_file_appears_only_when_it_is_whole(tmp_path):
    target = tmp_path / "part"
    with pytest.raises(ConnectionError), tasks.new_file(target.as_uri()) as file:
        file.write(b"half")
        raise ConnectionError
    assert not target.exists()
    with tasks.new_file(target.as_uri()) as file:
        file.write(b"whole")
    with tasks.open_file(target.as_uri()) as file:
        assert file.read() == b"whole"
