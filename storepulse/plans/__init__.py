"""The analytics: DataFrame -> DataFrame functions over the shop inputs."""
