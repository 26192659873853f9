"""The command-line jobs: generate feeds, then reconcile them with an audit that passes."""

import os

from feedmatch.__main__ import main
from feedmatch.session import work_dir
from feedmatch.sources.feeds import csv_feed_sink
from tests.test_properties import clean_feed


def test_generate_then_reconcile_with_audit(spark, capsys):
    root = work_dir(spark, "cli")
    source = os.path.join(root, "clean")
    csv_feed_sink(clean_feed(spark, 1500), source)
    target = os.path.join(root, "feeds")
    assert main(["generate", "--source", source, "--target", target, "--seed", "3", "--spread"]) == 0
    code = main(["reconcile", "--feed-a", os.path.join(target, "feed_a"), "--feed-b", os.path.join(target, "feed_b"),
                 "--manifest", os.path.join(target, "manifest"), "--as-of", "2025-01-01T00:00:00",
                 "--target", os.path.join(root, "results")])
    out = capsys.readouterr().out
    assert code == 0, out
    assert "MATCHED" in out and "True" not in out
