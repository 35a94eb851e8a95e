"""Jobs that apply and compare the released detectors."""
