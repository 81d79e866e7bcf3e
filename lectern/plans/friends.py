"""Plans for an export's friend graph and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.graph import circles, communities, distances, friendships, influence
from lectern.graph.network import FriendNetwork
from lectern.plans.settings import PERSONAL_LIST_LIMIT, SAMPLE_SETTINGS, Settings
from lectern.reports import social
from lectern.sources.exports import Export
from lectern.sources.scratch import freeing_scratch, new_folder, write_table


def mutual_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mutual friendships derived from the friend request history."""
    mutual = friendships.mutual_friendships(Export(spark, data_dir).friend_requests)
    return write_table(mutual, new_folder(spark, "friendships"))


def pending_friend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the friend requests that are still pending."""
    pending = friendships.pending_requests(Export(spark, data_dir).friend_requests)
    return write_table(pending, new_folder(spark, "pending_requests"))


def friends_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's friends."""
    return friendships.friends_of(Export(spark, data_dir).friendships)


def friends_talks(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Return the first ten talks given by each user's friends in the reporting period."""
    export = Export(spark, data_dir)
    return social.friends_talks(
        export.friendships, export.talks, *settings.period, PERSONAL_LIST_LIMIT
    )


def friends_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event registrations of each user's friends."""
    export = Export(spark, data_dir)
    return social.friends_events(export.friendships, export.registrations)


@freeing_scratch
def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest to each user up to five people with whom they have several mutual friends."""
    return social.friend_suggestions(Export(spark, data_dir).friendships)


@freeing_scratch
def attendance_with_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each talk's audience attended with a friend."""
    export = Export(spark, data_dir)
    return social.attendance_with_friends(
        export.talks, export.attendance, export.friendships
    )


@freeing_scratch
def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friend graph."""
    return circles.friend_circles(FriendNetwork.of(Export(spark, data_dir).friendships))


@freeing_scratch
def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities within the friend graph's components."""
    return communities.friend_communities(
        FriendNetwork.of(Export(spark, data_dir).friendships)
    )


@freeing_scratch
def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's centrality in the friend graph."""
    return influence.friend_influence(
        FriendNetwork.of(Export(spark, data_dir).friendships)
    )


@freeing_scratch
def hops_to_speaker(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Compute the shortest-path distance from each user to the nearest upcoming speaker."""
    export = Export(spark, data_dir)
    network = FriendNetwork.of(export.friendships)
    return distances.hops_to_speaker(
        network, export.users, export.talks, settings.as_of
    )
