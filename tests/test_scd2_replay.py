import datetime as dt
import os

import pytest

from paisaline.plans import partners
from paisaline.sources.tables import read_table

RUNS = [dt.date(2026, 6, 28), dt.date(2026, 6, 29), dt.date(2026, 6, 30)]
COLS = ["partner_line_id", "valid_from", "valid_to", "vendor", "business_date", "amount_paise", "vendor_status",
        "row_hash"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_single_pass_replay_equals_run_by_run(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    recs = partners.normalize_partner_records(read_table(spark, folder, "partner_lines"))
    appr = partners.approve_snapshots(recs, read_table(spark, folder, "partner_controls")).cache()
    iterative = partners.scd2_snapshot(recs, appr, RUNS).select(*COLS).collect()
    replay = partners.scd2_replay(recs, appr, RUNS).select(*COLS).collect()
    assert sorted(map(tuple, replay)) == sorted(map(tuple, iterative))
    assert len(replay) > 0
