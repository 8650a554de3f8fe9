import pytest

from velolake.llm import task_files


@pytest.mark.parametrize(
    ("hadoop", "arrow"),
    [
        ("s3a://corpus/tokens/run 1", "s3://corpus/tokens/run%201"),
        ("hdfs://names:8020/50%/s3a:", "hdfs://names:8020/50%25/s3a:"),
        ("file:/data/a#b?c", "file:/data/a%23b%3Fc"),
    ],
)
def test_converts_hadoop_path_to_arrow_uri(hadoop, arrow):
    # These paths are synthetic test data.
    assert task_files.to_arrow_uri(hadoop) == arrow


def test_failed_write_removes_only_its_own_file(tmp_path):
    output_dir = f"file:{tmp_path}/50% of #1"
    with task_files.create_file(output_dir, "whole") as file:
        file.write(b"kept")
    with pytest.raises(OSError, match="disk full"), task_files.create_file(
        output_dir, "broken"
    ) as file:
        file.write(b"half")
        raise OSError("disk full")
    assert [path.name for path in (tmp_path / "50% of #1" / "data").iterdir()] == [
        "whole"
    ]
    with task_files.open_file(f"{output_dir}/data/whole") as file:
        assert file.read() == b"kept"
