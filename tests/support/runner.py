"""Helpers for running multiple queries against one data folder and validating their results."""


def get_selected_query_names(request):
    """Return the query names of the collected tests that use the requesting fixture."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
