from cartcast.llm.cli import main

main()
