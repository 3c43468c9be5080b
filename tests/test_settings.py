from datetime import date

import pytest

from linkledger.settings import Settings, today


def test_default_lookback_covers_25_days_before_today():
    settings = Settings()
    assert [(today() - day).days for day in settings.days] == list(range(25, 0, -1))


@pytest.mark.parametrize(
    "changes",
    [
        {"sites": {"MLC": None}},
        {"sites": {"MLC": "America/Atlantis"}},
        {"sites": {}},
        {"windows": ()},
        {"windows": (24, 24)},
        {"windows": (1.5,)},
        {"lookback_days": 0},
        {"label_tokens": ()},
    ],
)
def test_constructor_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        Settings(**changes)


def test_from_dict_parses_json_values():
    settings = Settings.from_dict(
        {"run_date": "2020-02-29", "windows": [1, 12], "action_token": "HOGAR"}
    )
    assert settings == Settings(
        run_date=date(2020, 2, 29), windows=(1, 12), action_token="HOGAR"
    )
