from datetime import date

import pytest

from tests.support import post, site, write_export
from waymark import cli
from waymark.storage.tables import Table


def parse_command(command_line: str):
    return cli.make_parser().parse_args(command_line.split())


def test_job_runs_with_cli_options(spark, tmp_path, output):
    source = write_export(
        tmp_path / "source", sites=[site(1)], posts=[post(1, 1, "2025-01-01")]
    )
    options = (
        f"--as-of 2025-01-03 --urls-per-file 3 --generator me --save-result {output}"
    )

    cli.main(f"sitemap_documents --source {source} {options}".split())

    documents = Table(spark, output).read().orderBy("shard").collect()
    assert [row.n_urls for row in documents] == [3, 2]
    assert "<!-- Generator: me -->" in documents[1].document
    assert "<changefreq>daily</changefreq>" in documents[1].document


def test_write_job_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        parse_command("publish_sitemaps --source s")
    assert "--output" in capsys.readouterr().err
