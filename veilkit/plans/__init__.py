"""Change plans: desired state minus current state, validated per project."""
