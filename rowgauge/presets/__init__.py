"""Built-in rule sets, which also serve as examples for writing your own."""

from rowgauge.presets.deals import deal_rules
from rowgauge.presets.events import event_rules
from rowgauge.presets.order_lines import order_line_rules

__all__ = ["deal_rules", "event_rules", "order_line_rules"]
