"""The command-line entry point lists every table-returning job."""

from __future__ import annotations

from platewise.__main__ import available_jobs, main


def test_jobs_are_listed_with_descriptions(capsys):
    registry = available_jobs()
    for name in ("top_neighbourhoods", "load_star_schema", "stream_clean_listings", "build_neighbourhood_clusters"):
        assert name in registry
    assert "fit" not in registry
    main(["--list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(registry)
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_a_job_runs_from_the_command_line(sf0001, scratch_dir):
    import os

    out = os.path.join(scratch_dir, "zones")
    main(["zone_distribution", sf0001, "--output", out, "--master", "local[2]"])
    assert any(name.endswith(".parquet") for name in os.listdir(out))
