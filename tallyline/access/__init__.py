"""Login log analyses. Most take the visits DataFrame returned by `tallyline.layouts.access.visits`."""
