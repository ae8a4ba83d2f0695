"""CLI tests that follow the documented sequence of commands."""

import pytest

from fleettally.cli import COMMANDS, main
from fleettally.sources.dataset import get_table_location
from fleettally.streaming.inbox import ClosedInboxError


@pytest.fixture
def run(spark, capsys):
    def run_command(name, *flags, **options):
        capsys.readouterr()
        option_args = [
            f"--{key.replace('_', '-')}={value}" for key, value in options.items()
        ]
        main([name, *flags, *option_args])
        return capsys.readouterr().out

    return run_command


def test_generate_inject_stream_and_compare_twice(run, small_data, tmp_path):
    log = tmp_path / "log"
    inbox = tmp_path / "messages"
    collection = tmp_path / "collection"
    inject_options = {"send_log": log, "messages": inbox, "collection": collection}
    stream_options = {"inbox": inbox, "collection": collection}
    stream_options |= {
        "quarantine": tmp_path / "quarantine",
        "progress": tmp_path / "progress",
    }
    compare_options = {"collection": collection, "output": tmp_path / "report"}
    run(
        "generate",
        registry=get_table_location(small_data, "device_registry"),
        output=log,
        messages=50,
    )
    run(
        "load",
        documents=get_table_location(small_data, "window_docs"),
        collection=collection,
    )

    for order_flag in ("--disorder-ms=0", "--any-order"):
        run("reset", **stream_options)
        run("inject", **inject_options, windows_length_ms=1000)
        missing, _, total, *_ = run("compare", **compare_options).split()
        assert missing == total != "0"

        flags = "--close", "--file-format=json", order_flag
        run("stream-rollup", *flags, **stream_options, windows_length_ms=1000)
        assert run("compare", **compare_options).startswith(f"0 of {total} ")
        with pytest.raises(ClosedInboxError):
            run("inject", **inject_options)

    assert total in run(
        "sql", collection=collection, statement="SELECT count(c.sm1) FROM c"
    )
    assert total in run("show", location=tmp_path / "report" / "summary")
    assert "doc_id" in run("first", collection=collection)
    assert run("retired", location=collection).count("_retired") == 2


def test_named_queries_can_be_run_and_stored(run, small_data, tmp_path):
    stdout = run(
        "query", "--name=exception_summary", data=small_data, output=tmp_path / "out"
    )
    assert "exceptions" in stdout and stdout == run("show", location=tmp_path / "out")
    with pytest.raises(ValueError, match="window_rollup"):
        run("query", "--name=unknown", data=small_data)


@pytest.mark.parametrize("name", ["--help", *COMMANDS])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0 and "usage: fleettally" in capsys.readouterr().out
