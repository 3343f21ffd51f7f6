from macadam.accidents import queries
from macadam.accidents.tables import CARACT, LIEUX, USAGERS, VEHICULES
from tests.support import assert_rows_equal, count_shuffle_write_records, write_table


def test_accident_summary_shuffles_each_accident_id_once(spark, tmp_path):
    accident_ids = range(10_000)
    write_table(tmp_path, CARACT, ({"num_acc": n} for n in [*accident_ids, 0, None]))
    write_table(tmp_path, LIEUX, ({"num_acc": 0, "vma": vma} for vma in (50, 50, 901)))
    write_table(tmp_path, VEHICULES, ({"num_acc": n} for n in (1, -1, None)))
    write_table(
        tmp_path, USAGERS, ({"num_acc": 0, "grav": grav} for grav in (1, 2, 2, None))
    )
    summary_df = queries.accident_summary(spark, str(tmp_path))

    assert 10_000 <= count_shuffle_write_records(spark, summary_df.collect) < 10_100
    unmatched_rows = ((n, 0, 0, 0, 0, None) for n in accident_ids[2:])
    assert_rows_equal(
        summary_df, [(0, 2, 0, 3, 1, 50), (1, 0, 1, 0, 0, None), *unmatched_rows]
    )
