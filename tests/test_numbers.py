import pytest

from loadbay.functions.cells import shown_number


@pytest.mark.parametrize("value, number_format, shown", [
    ("1.005", "0.00", "1.01"), ("-0.001", "0.00", "0.00"), ("1234567.5", "#,##0", "1,234,568"), ("-1234.565", "#,##0.00", "-1,234.57"),
    ("0.125", "0%", "13%"), ("0.12345", "0.00%", "12.35%"), ("0.0000108", "0.00E+00", "1.08E-05"), ("0", "0.00E+00", "0.00E+00"),
    ("9.999E9", "0.00E+00", "1.00E+10"), ("1.5E+30", None, "1.5E+30"), ("1.0988712E-5", "General", "1.09887E-05"), ("0.00001", None, "0.00001"),
    ("123456789.987654", "General", "123456790"), ("0.1234567894", None, "0.123456789"), ("12345678901", None, "12345678901"),
    ("99999999999.9", None, "1E+11"), ("3.10", None, "3.1"), ("1.123456789012", "0.0000000000", "1.1234567890"), ("x", None, None), (None, "0.00", None),
])
def test_shown_numbers(value, number_format, shown):
    assert shown_number(value, number_format) == shown
