"""Tests that the README example runs as written on a dataset unrelated to card accounts."""

import re
from pathlib import Path

import numpy as np
import pandas as pd

README = Path(__file__).parent.parent / "README.md"


def test_library_example(spark, configure, tmp_path):
    # Synthetic data: members on the trial plan with few visits churn.
    rng = np.random.default_rng(0)
    members = pd.DataFrame(
        {
            "plan": rng.choice(["trial", "yearly"], 600),
            "region": rng.choice([*"NESW"], 600),
        }
    )
    members["visits"], members["fee in €"] = rng.integers(0, 20, 600), rng.uniform(
        5, 30, 600
    ).round(2)
    members["status"] = np.where(
        (members.plan == "trial") & (members.visits < 10), "cancelled", "active"
    )
    members.to_csv(tmp_path / "members.csv", index=False)

    (example,) = re.findall(
        r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
    )
    for path in ("members.csv", "out"):
        example = example.replace(f'"{path}"', repr(str(tmp_path / path)))
    # The example sets the time zone when it opens the session; configure restores it after the test.
    configure({"spark.sql.session.timeZone": "UTC"})
    namespace = {}
    exec(example, namespace)

    assert namespace["settings"].measures == ("visits", "fee in €")
    scores = namespace["scores"].toPandas()
    assert len(scores) == 180 and (scores.prediction == scores.churn).mean() > 0.97
